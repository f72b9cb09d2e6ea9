"""Find the closest text within Levenshtein distance 2 of each query, with no false negatives.

Two strings are within two edits only if deleting up to two characters from each yields a common variant
(Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Long strings have too
many deletion variants, so they are split into three segments. Two edits leave at least one intact, and
a long segment is a selective join key (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    col,
    concat,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    size,
    substr,
    when,
)

from larder.operators.joins import skew_join, repartition_for_fanout
from larder.operators.ranking import top_per_group
from larder.sources.scratch import materialize

MAX_EDITS = 2
_MAX_SHORT_QUERY_LENGTH = 20
_SEGMENTS = MAX_EDITS + 1
_SEGMENT_KEY = ["length", "part", "segment"]


def find_closest_texts(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``id`` and ``distance`` of the closest text for each ``query`` that has a match.

    ``queries`` has distinct values in ``query``, each with its ``max_edits`` from 0 to 2. ``texts`` has
    ``id`` and ``text``. An edit inserts, deletes or substitutes one code point. Ties are broken by lowest id.
    """
    texts = materialize(
        texts.dropna(subset="text").groupBy("text").agg(F.min("id").alias("id"))
    )
    joined = materialize(
        queries.join(texts.withColumnRenamed("text", "query"), "query", "left")
    )
    exact = joined.dropna(subset="id").select("query", "id", lit(0).alias("distance"))
    unmatched = joined.where(col("id").isNull() & (col("max_edits") > 0)).drop("id")
    is_short = length("query") <= _MAX_SHORT_QUERY_LENGTH
    short_texts = texts.where(length("text") <= _MAX_SHORT_QUERY_LENGTH + MAX_EDITS)
    long_texts = texts.where(length("text") > _MAX_SHORT_QUERY_LENGTH - MAX_EDITS)
    candidates = _match_by_deletions(unmatched.where(is_short), short_texts)
    if not long_texts.isEmpty():
        candidates = candidates.unionByName(
            _match_by_segments(unmatched.where(~is_short), long_texts)
        )
    fuzzy = candidates.where(col("distance").between(0, col("max_edits")))
    return exact.unionByName(
        top_per_group(fuzzy, ["query"], ["distance", "id"], 1).select(*exact.columns)
    )


def _match_by_deletions(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Generate candidate matches by joining queries and texts on their deletion variants.

    Texts with the same variant and deletion positions are equidistant from a query, so only the lowest id
    is kept. A variant's join fan-out is therefore bounded by its length, however many texts share it.
    """
    text_variants = (
        _deletion_variants(texts, "text", lit(MAX_EDITS))
        .groupBy("rest", "text_gap", "text_next_gap")
        .agg(F.min("id").alias("id"))
    )
    query_variants = _deletion_variants(queries, "query", col("max_edits"))
    # A position deleted on both sides is one substitution; on one side only, it is one insertion or deletion.
    positions = array("query_gap", "query_next_gap", "text_gap", "text_next_gap")
    return skew_join(query_variants, text_variants.hint("merge"), ["rest"]).select(
        "query",
        "max_edits",
        "id",
        size(array_remove(array_distinct(positions), 0)).alias("distance"),
    )


def _deletion_variants(df: DataFrame, column: str, max_deletions: Column) -> DataFrame:
    """Generate each variant (``rest``) with up to ``max_deletions`` deletions, and its two deletion positions.

    Position 0 means no deletion. If both positions are equal, the second is negated to keep them distinct.
    """
    first_pos = col("_first")
    second_pos = col("_second")
    can_delete_again = (max_deletions > 1) & first_pos.between(1, length("rest"))
    second_positions = when(
        can_delete_again, array_append(sequence(first_pos, length("rest")), 0)
    )
    return (
        repartition_for_fanout(df, column)
        .withColumn("_first", explode(sequence(lit(0), length(column))))
        .withColumn("rest", _delete_char(col(column), first_pos))
        .withColumn("_second", explode(second_positions.otherwise(array(lit(0)))))
        .select(
            *df.columns,
            _delete_char(col("rest"), second_pos).alias("rest"),
            first_pos.alias(f"{column}_gap"),
            when(second_pos == first_pos, -second_pos)
            .otherwise(second_pos)
            .alias(f"{column}_next_gap"),
        )
    )


def _delete_char(text: Column, position: Column) -> Column:
    return concat(left(text, position - 1), substr(text, position + 1))


def _match_by_segments(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the edit distance between queries and texts that share a segment.

    Hot segments, where a text would need more comparisons than it has variants, fall back to deletion matching.
    """
    query_segments = _query_segments(queries)
    text_segments = _text_segments(texts)
    hot_segments = (
        query_segments.groupBy(*_SEGMENT_KEY)
        .count()
        .where(col("count") > F.pow("length", 2))
    )
    hot_segments = materialize(hot_segments)
    candidates = skew_join(
        skew_join(query_segments, hot_segments, _SEGMENT_KEY, "left_anti"),
        text_segments.hint("merge"),
        _SEGMENT_KEY,
    ).select(
        "query",
        "max_edits",
        "id",
        levenshtein("query", "text", MAX_EDITS).alias("distance"),
    )
    if hot_segments.isEmpty():
        return candidates
    fallback_inputs = [
        skew_join(segments, hot_segments, _SEGMENT_KEY, "left_semi")
        .select(*df.columns)
        .distinct()
        for segments, df in ((query_segments, queries), (text_segments, texts))
    ]
    return candidates.unionByName(_match_by_deletions(*fallback_inputs))


def _text_segments(texts: DataFrame) -> DataFrame:
    return _with_parts(texts.withColumn("length", length("text"))).withColumn(
        "segment", _segment("text", 0)
    )


def _query_segments(queries: DataFrame) -> DataFrame:
    """Generate the query substrings that could match an unedited text segment, for each candidate ``length``.

    At least one unedited segment has no more edits than segments before it, and likewise after it. This
    bounds how far its position can shift.
    """
    query_length = length("query")
    segment_index = col("part")
    shift = col("shift")
    text_lengths = sequence(query_length - MAX_EDITS, query_length + MAX_EDITS)
    return (
        _with_parts(queries.withColumn("length", explode(text_lengths)))
        .withColumn("shift", explode(sequence(-segment_index, segment_index)))
        .where(F.abs(query_length - col("length") - shift) <= MAX_EDITS - segment_index)
        .withColumn("segment", _segment("query", shift))
    )


def _with_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("part", explode(lit(list(range(_SEGMENTS)))))


def _segment(column: str, shift: Column | int) -> Column:
    start, end = (
        floor(col("length") * (col("part") + offset) / _SEGMENTS).cast("int")
        for offset in (0, 1)
    )
    return substr(column, start + shift + 1, end - start)
