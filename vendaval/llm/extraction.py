"""Extract the main text of web pages using maximum subsequence segmentation.

Words get positive scores and tags negative ones, based on how often tokens with the same features
were content on labelled pages. A single pass finds the contiguous span with the highest sum
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm import markup, tables
from vendaval.llm.markup import Token

# Penalty for a tag that is never content, relative to a word that always is, as in the paper.
TAG_COST = 3.25

# Number of observations at which a feature's counts carry as much weight as its prior.
PRIOR_PSEUDOCOUNT = 2
MAX_TOKEN_FEATURES = 10_000


@dataclass(frozen=True)
class TokenWeights:
    """Content and total occurrence counts per token feature, learned from labelled pages."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token, is_labelled: bool) -> float:
        """Score a token. If the page `is_labelled`, also consider whether it is in the article."""
        base_feature, article_feature = _token_features(token)
        prob = self._chance(base_feature, _prior_probability(token))
        if is_labelled:
            prob = self._chance(
                article_feature, 0.99 if token.zone.article else 0.01 * prob
            )
        return -TAG_COST * (1 - prob) if token.tag else prob * len(token.text.split())

    def _chance(self, feature: str, prior: float) -> float:
        content_count, total_count = self.counts.get(feature, (0, 0))
        return (content_count + PRIOR_PSEUDOCOUNT * prior) / (
            total_count + PRIOR_PSEUDOCOUNT
        )


def fit_token_weights(
    pages: DataFrame, max_pages: int = 2_000, *, html_column: str = "html"
) -> TokenWeights:
    """Fit token weights on a sample of at most `max_pages` labelled pages.

    A page is labelled if an `article` or `main` element marks its content, whether added by the
    author or an annotator. If there are no labelled pages, the weights fall back to the priors.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, totals = Counter(), Counter()
        for html in (html for batch in batches for html in batch["html"]):
            tokens = list(markup.tokenize(html.as_py()))
            for token in tokens if _has_labelled_content(tokens) else ():
                occurrences = 1 if token.tag else len(token.text.split())
                for feature in _token_features(token):
                    totals[feature] += occurrences
                    content[feature] += occurrences * token.zone.article
        if totals:
            columns = {
                "kind": list(totals),
                "content": [*content.values()],
                "seen": [*totals.values()],
            }
            yield pa.record_batch(columns)

    html = pages.select(F.make_valid_utf8(html_column).alias("html"))
    labelled = html.filter(
        F.col("html").rlike(rf"(?i)<({'|'.join(markup.ARTICLE_ELEMENTS)})\b")
    )
    counts = (
        tables.bounded_sample(labelled, max_pages)
        .mapInArrow(count_features, "kind string, content long, seen long")
        .groupBy("kind")
        .agg(F.sum("content").alias("content"), F.sum("seen").alias("seen"))
    )
    top_features = (
        counts.orderBy(F.desc("seen"), "kind").limit(MAX_TOKEN_FEATURES).collect()
    )
    return TokenWeights(
        {feature: (content, total) for feature, content, total in top_features}
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, *, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the main text extracted from each row's full page.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces.
    Scripts, styles and comments are ignored, and boilerplate inside the best span, such as an advert
    between two paragraphs, is removed. Null, empty and wordless pages yield an empty string. Ties
    go to the first span. Rows are processed independently, so duplicate rows get identical text.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "", weights) for html in htmls), pa.string()
        )

    wrapped = tables.wrap_columns(
        pages, {"text": extract(F.make_valid_utf8(html_column))}
    )
    return tables.unwrap_columns(wrapped, {"text": F.col("text")})


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring token span, excluding boilerplate."""
    tokens = list(markup.tokenize(html))
    is_labelled = _has_labelled_content(tokens)
    best_span = tokens[
        find_max_subarray(weights.score(token, is_labelled) for token in tokens)
    ]
    text = "".join(
        token.text for token in best_span if token.tag or not token.zone.furniture
    )
    return " ".join(text.split())


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum contiguous slice, or an empty one if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, position + 1)
            best_sum = running_sum
    return best_span


def _has_labelled_content(tokens: Sequence[Token]) -> bool:
    return any(
        zone.article and not zone.furniture and text.strip() for _, text, zone in tokens
    )


def _token_features(token: Token) -> tuple[str, str]:
    """Return a token's base feature and a variant marking it as inside or outside the article.

    The base feature generalizes from labelled pages to pages without article markup.
    """
    in_article, in_boilerplate, in_link, block = token.zone
    feature = (
        f"<{token.tag}>" if token.tag else f"{'link' if in_link else 'word'} in {block}"
    )
    feature += " of furniture" * in_boilerplate
    return feature, f"{feature} {'inside' if in_article else 'outside'}"


def _prior_probability(token: Token) -> float:
    """Return the prior probability that a token is content."""
    if token.zone.furniture:
        return 0.01
    in_prose = token.zone.block in markup.PROSE_ELEMENTS
    if token.tag:
        return 0.95 if token.tag in markup.PROSE_ELEMENTS or in_prose else 0.2
    return 0.1 if token.zone.link and not in_prose else 0.9 if in_prose else 0.5
