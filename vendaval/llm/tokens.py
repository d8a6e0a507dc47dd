"""Document tokenization, with token ids split into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from vendaval.llm import arrays

TOKEN_DTYPE = np.dtype("<u4")

# A worker clears its cache of words and their token ids once it exceeds this size.
REMEMBERED_BYTES = 40 << 20
# Uncached words are batched into strings of about this length for the tokenizer.
ENCODER_BYTES = 4 << 10


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def token_pieces(
    docs: DataFrame,
    tokenizer_path: Path,
    eos_token_id: int,
    max_length: int = 4096,
    *,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split into pieces of at most `max_length` ids.

    Returns the id, `piece` (0-based), `start` (token offset within the document), `length`, and
    `ids` as little-endian 32-bit integers. Only a document's last piece can be shorter than
    `max_length`. Null text is treated as empty and produces only `eos_token_id`. Duplicate rows and
    rows with null ids are encoded normally.

    `tokenizer_path` is a `tokenizers` JSON file, which is read on the driver and broadcast. If the
    tokenizer drops whitespace and never merges across it, `word_by_word` produces the same ids many
    times faster by encoding each distinct word once per Python worker.
    """
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"json": tokenizer_path.read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = (_WordEncoder if word_by_word else _Encoder)(
                state["json"]
            )
        for batch in arrays.slice_text_batches(batches):
            ids, lengths = state["encoder"].encode(batch["text"].fill_null(""))
            ids = np.insert(ids, np.cumsum(lengths), eos_token_id)
            lengths = lengths + 1
            piece_counts = -(-lengths // max_length)
            doc_indices = arrays.lengths_to_run_ids(piece_counts)
            piece_indices = arrays.ragged_range(
                np.zeros_like(piece_counts), piece_counts
            )
            piece_lengths = np.minimum(
                lengths[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": piece_lengths,
                    "ids": arrays.pack_binary(
                        ids, arrays.lengths_to_offsets(piece_lengths)
                    ),
                }
            )

    texts = docs.select(F.col(id_column).cast("long"), F.make_valid_utf8(text_column))
    schema = "id long, piece int, start long, length long, ids binary"
    return (
        texts.toDF("id", "text")
        .mapInArrow(tokenize_batches, schema)
        .withColumnRenamed("id", id_column)
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        encodings = (self._encoding(text.as_py()) for text in texts)
        ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(ids), np.array([*map(len, ids)], np.int64)

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


class _WordEncoder(_Encoder):
    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._lengths = np.empty(0, TOKEN_DTYPE), np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = arrays.split_words(texts)
        cache_indices = self._entries(split.vocabulary.cast(pa.string()))[split.ids]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            arrays.ragged_range(
                arrays.lengths_to_offsets(self._lengths)[cache_indices], lengths
            )
        ]
        return ids, np.diff(
            arrays.lengths_to_offsets(lengths)[arrays.lengths_to_offsets(split.lengths)]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, lengths = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, lengths
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in space-joined batches for speed, mapping tokens to words by offset."""
        ids = [np.empty(0, TOKEN_DTYPE)]
        lengths = [np.empty(0, np.int64)]
        strings = words.to_numpy(zero_copy_only=False)
        widths = pc.utf8_length(words).to_numpy() + 1
        for start, stop in arrays.split_by_weight(widths, ENCODER_BYTES):
            encoding = self._encoding(" ".join(strings[start:stop]))
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            lengths.append(
                np.diff(
                    token_starts.searchsorted(
                        arrays.lengths_to_offsets(widths[start:stop])
                    )
                )
            )
        return np.concatenate(ids), np.concatenate(lengths)
