"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, in pure Spark SQL.

Unigrams and bigrams are hashed into a table sized for the corpus, then counted over all distinct
texts and over the trusted subset. This gives two multinomials, as in Xie et al., "Data Selection
for Language Models via Importance Resampling" (2023). A document's score is the mean log-likelihood
ratio of its n-grams: near 0 for text that resembles the trusted documents, and strongly negative
for text that is common in the corpus but rare in the trusted subset.

Fitting shuffles only candidate duplicate texts, and each task pre-aggregates to one row per bucket.
Scoring is a projection.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from duecourse.llm.corpus import select_id_and_text, let, null_to_empty, stored_step
from duecourse.llm.sparse_join import split_by_possible_match
from duecourse.sources.workspace import scratch_scope

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document fails if its n-grams are, on average, under two thirds as likely in trusted text.
MIN_SCORE = math.log(2 / 3)
#: Upper bound on the automatic bucket count. The weights are broadcast: 8 MiB of doubles.
MAX_BUCKETS = 1 << 20
_BUCKETS_PER_GRAM = 8
# Cap on the bucket count used to scale the frequency-weighted prior.
_PRIOR_BUCKETS = 10_000
# An n-gram with an expected count up to this value may be absent from trusted text by chance.
_CHANCE_COUNT = 5

SYMBOLS = "#*$%&|<>"
_CONTROL_SPACES = "\t\n\v\f\r"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_TOKEN_PATTERN = r"\p{javaLetterOrDigit}++|[^\s\p{javaLetterOrDigit}]++"
# A trigram's hash and position are packed into one long, with the position in the low 31 bits.
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratio of the probability in trusted text to that in the whole corpus."""

    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean weight of a text's n-grams, summed in order, or 0 if it has none."""
        weights = _packed_literal(self.weights)

        def sum_weights(ngrams: Column) -> Column:
            num_buckets = len(self.weights)
            return aggregate(
                ngrams, lit(0.0), lambda acc, x: acc + weights[x % num_buckets]
            )

        def mean_weight(tokens: Column) -> Column:
            next_tokens = F.slice(tokens, 2, size(tokens))
            bigrams = transform(
                next_tokens, lambda token, i: _bigram_hash(tokens[i], token)
            )
            return sum_weights(concat(tokens, bigrams)) / greatest(
                2 * size(tokens) - 1, lit(1)
            )

        return let(_token_hashes(text), mean_weight)


def fit_likelihood_ratio(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int | None = None,
    max_trusted: int = 100_000,
    prior_per_bucket: float = 2.0,
) -> LikelihoodRatio:
    """Fit the model on n-gram counts of all documents and of those with a ``doc_id`` in ``trusted``.

    Each distinct text is counted once, even if its id is null, and is trusted if any of its
    duplicates is. Only the ``max_trusted`` trusted ids with the smallest hashes are used, which
    bounds the broadcast size. By default there are at least eight ``buckets`` per distinct n-gram,
    up to ``MAX_BUCKETS``, so that collisions with clean text do not mask rare low-quality n-grams.

    The trusted counts are smoothed towards the corpus distribution, so every weight is 0 if there
    are no trusted documents. A bucket's prior is proportional to its corpus frequency and does not
    grow with the table size. The prior has a lower bound, so that rare n-grams absent from trusted
    text by chance cannot cause a document to fail.
    """
    num_buckets = buckets or MAX_BUCKETS
    with scratch_scope():
        texts = _distinct_texts(documents, trusted, max_trusted)
        counts = stored_step(
            documents.sparkSession, _count_ngrams, texts, num_buckets
        ).toArrow()
    bucket_ids = counts["bucket"].to_numpy()
    if not buckets:
        # A power of two divides the original bucket count, so buckets merge without recounting.
        num_buckets = min(
            num_buckets, 1 << (_BUCKETS_PER_GRAM * len(bucket_ids)).bit_length()
        )
    raw_counts, target_counts = (
        np.bincount(bucket_ids % num_buckets, counts[name].to_numpy(), num_buckets)
        for name in ("raw", "target")
    )
    raw_freq = raw_counts / max(raw_counts.sum(), 1)
    expected_counts = raw_freq * target_counts.sum()
    floor = np.clip(expected_counts, 1, _CHANCE_COUNT)
    prior = prior_per_bucket * np.maximum(
        raw_freq * min(buckets or math.inf, _PRIOR_BUCKETS), floor
    )
    weights = np.log((target_counts + prior) / (expected_counts + prior))
    return LikelihoodRatio(tuple(weights.tolist()))


def score_documents(
    documents: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, :func:`text_statistics`, ``base_failed``, ``kept`` and ``score`` per row.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are in
    repeated trigrams. Any other text is kept if it scores at least ``min_score``. Null and empty
    texts have zero counts and fail, and long texts are not truncated. Every input row produces an
    output row, including duplicates and rows with a null id.
    """
    quality = _evaluate_quality(null_to_empty("text"), model, min_score)
    return documents.select("doc_id", inline(array(quality)))


def filter_by_quality(
    documents: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as ``kept``, with all input columns."""
    return documents.where(
        _evaluate_quality(null_to_empty("text"), model, min_score)["kept"]
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, splitting words on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any trigram that occurs more than once.
    """
    normalized = text
    for space in _CONTROL_SPACES:
        normalized = replace(normalized, lit(space), lit(" "))
    without_symbols = text
    for symbol in SYMBOLS:
        without_symbols = replace(without_symbols, lit(symbol))
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    )

    def compute_counts(fields: Column) -> Column:
        counts = {
            "n_words": size(array_remove(fields, "")),
            "word_chars": length(text) - size(fields) + 1,
            "n_symbols": octet_length(text) - octet_length(without_symbols),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": let(array_remove(fields, ""), _repeated_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(split(normalized, " "), compute_counts)


def _distinct_texts(
    documents: DataFrame, trusted: DataFrame, max_trusted: int
) -> DataFrame:
    """Return each distinct ``text`` with a ``trusted`` flag that is true or null.

    Hashes only select candidate duplicates, which are then compared by their full text.
    """
    sample = trusted.select(col("doc_id").cast("long")).distinct()
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_trusted)
    hashed = select_id_and_text(documents).withColumn("digest", xxhash64("text"))
    duplicate_digests = (
        hashed.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    flagged = hashed.join(
        broadcast(sample.withColumn("trusted", lit(True))), "doc_id", "left"
    )
    candidates, unique = split_by_possible_match(flagged, duplicate_digests, ["digest"])
    deduplicated = candidates.groupBy("text").agg(F.max("trusted").alias("trusted"))
    return unique.select(deduplicated.columns).unionByName(deduplicated)


def _count_ngrams(texts: DataFrame, buckets: int) -> DataFrame:
    """Count n-grams per non-empty ``bucket`` in all (``raw``) and trusted (``target``) texts."""
    # With an inner explode, Catalyst would tokenize twice more just to filter out empty texts.
    tokens = texts.select("trusted", _token_hashes(col("text")).alias("tokens")).select(
        "*", posexplode_outer("tokens").alias("at", "token")
    )
    bigram = _bigram_hash(get("tokens", col("at") - 1), col("token"))
    ngrams = tokens.select("trusted", stack(lit(2), "token", bigram).alias("gram"))
    return (
        ngrams.where(col("gram").isNotNull())
        .groupBy((col("gram") % buckets).alias("bucket"))
        .agg(count("*").alias("raw"), count("trusted").alias("target"))
    )


def _packed_literal(values: Sequence[float]) -> Column:
    """Build an array literal of primitive doubles.

    ``lit`` would box every element and print the whole array in every query plan.
    """
    sc = SparkSession.active().sparkContext
    jvm, sql = sc._jvm, sc._jvm.org.apache.spark.sql
    doubles = sc._gateway.new_array(jvm.double, len(values))
    jvm.java.nio.ByteBuffer.wrap(
        np.asarray(values, ">f8").tobytes()
    ).asDoubleBuffer().get(doubles)
    array_data = sql.catalyst.expressions.UnsafeArrayData.fromPrimitiveArray(doubles)
    array_type = sql.types.DataTypes.createArrayType(
        sql.types.DataTypes.DoubleType, False
    )
    literal = sql.catalyst.expressions.Literal(array_data, array_type)
    return Column(sql.classic.ExpressionUtils.column(literal))


def _evaluate_quality(text: Column, model: LikelihoodRatio, min_score: float) -> Column:
    def apply_rules(metrics: Column) -> Column:
        counts = metrics["counts"]
        score = metrics["score"]
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        stat_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *(counts[name].alias(name) for name in stat_names),
            base_failed.alias("base_failed"),
            (~base_failed & (score >= min_score)).alias("kept"),
            score.alias("score"),
        )

    metrics = struct(
        text_statistics(text).alias("counts"), model.score(text).alias("score")
    )
    return let(metrics, apply_rules)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorts the trigram hashes to find candidates, then compares their words to rule out collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    keys = transform(
        sequence(lit(0), size(words) - 3),
        lambda start: xxhash64(*get_trigram(start))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(start),
    )
    candidates = _duplicate_elements(
        keys, lambda left, right: right <= left.bitwiseOR(_POSITION_MASK)
    )
    repeats = _duplicate_elements(
        transform(candidates, decode_key),
        lambda left, right: left["words"] == right["words"],
    )
    positions = transform(
        repeats, lambda repeat: sequence(repeat["start"], repeat["start"] + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(positions)))).otherwise(0)


def _duplicate_elements(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort an array and return the elements that match an adjacent one under ``is_equal``."""
    return let(
        sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, i: is_equal(get(sorted_values, i - 1), value)
            | is_equal(value, get(sorted_values, i + 1)),
        ),
    )


def _token_hashes(text: Column) -> Column:
    """Return a 30-bit hash of each token. A run of punctuation also counts as a token."""
    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return transform(tokens, lambda token: shiftrightunsigned(F.hash(token), 2))


def _bigram_hash(first: Column, second: Column) -> Column:
    return shiftleft(first, 1).bitwiseXOR(second)
