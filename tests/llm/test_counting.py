import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    random_text,
    words_of,
)
from vendaval.llm import arrays, backoff, counting, jaccard

LOAD_WITHOUT_THE_PACKAGE = """
import pickle, sys
sys.modules["vendaval"] = None
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.mark.parametrize("salts, key", [(1, np.uint32), (3, np.uint64)])
def test_join_returns_corpus_count_for_every_word(spark, monkeypatch, salts, key):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 500)
    rows = [
        (n, f"The {random_text(n, n)} the") for n in range(40)
    ] + EDGE_CASE_DOCUMENTS
    docs = create_dataframe(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "text AS original", "text"
    )
    chunks = counting.word_chunks(docs)
    buckets = counting.Buckets(50, salts, key)
    exploded = buckets.explode(chunks, counting.word_hashes)
    joined = buckets.join(
        exploded, buckets.count_table(exploded, min_count=1)
    ).toArrow()

    words, counts = [], []
    for chunk in counting.iter_chunks(chunks.toArrow().to_batches()):
        chunk_counts = counting.unpack_joined_counts(
            joined.filter(pc.field("chunk") == chunk["chunk"][0])
        )
        counts += chunk_counts[
            np.unique(counting.word_hashes(chunk), return_inverse=True)[1]
        ].tolist()
        for document in chunk["documents"][0].as_py():
            words += words_of(document["original"])
    expected = Counter(word for _, text in rows for word in words_of(text))
    assert Counter(words) == expected and counts == [expected[word] for word in words]


@pytest.mark.parametrize("key", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
def test_sort_is_stable_for_hashes_differing_only_in_low_bits(key, size):
    high, low = np.random.default_rng(size).integers(0, 40, (2, size)).astype(key)
    hashes = high << key(8 * high.itemsize - 6) | low
    sorted_hashes, positions = arrays.sort_hashes(hashes)
    assert positions.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes.tolist())


def test_self_join_uses_one_shuffle_and_encodes_counts_as_bytes(spark, capsys):
    word_counts = {
        "once": 1,
        "twice": 2,
        "below": 254,
        "at": 255,
        "above": 256,
        "often": 70_000,
    }
    text = " ".join(word for word, count in word_counts.items() for _ in range(count))
    chunks = counting.word_chunks(
        create_dataframe(spark, DOCUMENTS_SCHEMA, [(1, text)]).select("doc_id", "text")
    )
    buckets = counting.Buckets(3, 1, np.uint64)
    joined = buckets.self_join(
        buckets.explode(chunks, counting.word_hashes), min_count=2
    )
    joined.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    rows = joined.toArrow()
    assert sorted(counting.unpack_joined_counts(rows)) == [0, 2, 254, 255, 256, 70_000]
    assert arrays.byte_lengths(rows["counts"]).sum() == len(word_counts)


def test_task_code_unpickles_without_package_on_executors(spark, monkeypatch):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, task_code):
        payloads.append(original_dumps(serializer, task_code))
        return payloads[-1]

    docs = create_dataframe(spark, DOCUMENTS_SCHEMA, [(1, "some words")])
    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
    backoff.score_documents(docs, order=1)
    jaccard.near_duplicate_groups(docs)
    assert payloads
    command = [sys.executable, "-c", LOAD_WITHOUT_THE_PACKAGE]
    subprocess.run(command, input=b"".join(payloads), check=True, timeout=120)
