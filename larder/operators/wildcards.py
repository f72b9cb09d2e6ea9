"""Match many wildcard patterns against many texts.

``%`` matches any sequence of characters and ``_`` matches exactly one. There is no escape character, and a
pattern must match the whole text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    rlike,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from larder.operators.joins import measured, skew_join, repartition_for_fanout
from larder.operators.ranking import top_per_group
from larder.operators.substrings import find_terms
from larder.sources.scratch import materialize

_LITERAL_RUN = "[^%_]+"
_TESTS_PER_BUCKET = 1_000_000

# Ordered rewrite rules that convert a pattern to a regex. A segment between two % becomes an atomic group that
# matches its first occurrence, which loses no matches and prevents exponential backtracking.
_TO_REGEX = (
    (r"[\p{Punct}&&[^%_]]", r"\\$0"),
    ("_", "."),
    ("%+([^%]++)(?=%)", "(?>.*?$1)"),
    ("%+", ".*"),
)


def count_pattern_matches(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``pattern``, ``match_count`` and ``first_id`` for each distinct pattern that matches any text.

    ``texts`` has ``id`` and ``text`` columns. Patterns of the form ``x``, ``x%``, ``%x`` and ``%x%`` are resolved
    from per-literal counts, and wildcard-only patterns from text lengths. Any other pattern is tested against the
    distinct texts that contain its rarest literal, anchored to the start or end if the pattern requires it.
    """
    distinct_texts = materialize(
        texts.dropna(subset="text")
        .groupBy("text")
        .agg(F.min("id").alias("id"), count("*").alias("count"))
    )
    has_literal = col("pattern").rlike(_LITERAL_RUN)
    return _match_by_rarest_literal(
        distinct_texts, patterns.where(has_literal)
    ).unionByName(_match_by_length(distinct_texts, patterns.where(~has_literal)))


def _match_by_rarest_literal(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    parts = split("pattern", "[%_]+")
    literals = (
        patterns.select(
            "pattern",
            size(parts).alias("parts"),
            posexplode(parts).alias("part", "term"),
        )
        .where(col("term") != "")
        .select(
            "pattern",
            _run(col("part") == 0, col("part") == col("parts") - 1).alias("run"),
        )
    )
    occurrences = materialize(
        _find_literal_occurrences(texts, literals.select("run.term").distinct())
    )
    literal_stats = materialize(
        occurrences.groupBy("run").agg(*_match_aggregates(), count("*").alias("texts"))
    )

    is_simple = col("pattern").rlike(rf"\A%*+{_LITERAL_RUN}+%*+\z")
    simple_matches = (
        literals.where(is_simple)
        .join(literal_stats, "run")
        .select("pattern", "match_count", "first_id")
    )
    literal_counts = skew_join(
        literals.where(~is_simple), literal_stats, ["run"], "left"
    )
    rarest = top_per_group(
        literal_counts, ["pattern"], [asc_nulls_first("texts"), "run"], 1
    ).dropna(subset="texts")
    return simple_matches.unionByName(
        _verify_candidates(
            texts, occurrences, materialize(rarest.select("pattern", "run", "texts"))
        )
    )


def _run(at_start: Column, at_end: Column) -> Column:
    """Build a struct of a literal ``term`` and its start and end anchors. Both anchors mean an exact match."""
    return struct("term", at_start.alias("at_start"), at_end.alias("at_end"))


def _find_literal_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row for each text and each ``run`` (a term with its anchors) that it matches."""
    text, term = col("text"), col("term")
    anchors = {
        (False, False): lit(True),
        (True, False): text.startswith(term),
        (False, True): text.endswith(term),
        (True, True): text == term,
    }
    literals = array_compact(
        array(
            *(
                when(condition, _run(*map(lit, flags)))
                for flags, condition in anchors.items()
            )
        )
    )
    matches = find_terms(texts.select("id", "text"), terms).join(texts, "id")
    return matches.select("id", "count", explode(literals).alias("run"))


def _verify_candidates(
    texts: DataFrame, occurrences: DataFrame, probes: DataFrame
) -> DataFrame:
    """Test each pattern on the texts containing its literal, salting them into buckets by the number of tests."""
    bucket_count = least(ceil(F.sum("texts") / _TESTS_PER_BUCKET), F.max("texts"))
    buckets_per_literal = measured(
        probes.groupBy("run").agg(bucket_count.alias("lots"))
    )
    salted_occurrences = skew_join(
        occurrences.drop("count"), buckets_per_literal, ["run"]
    ).withColumn("lot", pmod(xxhash64("id"), col("lots")))
    replicated_probes = skew_join(probes, buckets_per_literal, ["run"]).select(
        "pattern",
        "run",
        _as_regex(col("pattern")).alias("regex"),
        explode(sequence(lit(0), col("lots") - 1)).alias("lot"),
    )
    candidates = repartition_for_fanout(replicated_probes, "run", "lot").join(
        salted_occurrences.join(texts, "id"), ["run", "lot"]
    )
    return _aggregate_matches(candidates.where(rlike("text", "regex")), "pattern")


def _as_regex(pattern: Column) -> Column:
    for search, replacement in _TO_REGEX:
        pattern = regexp_replace(pattern, search, replacement)
    return concat(lit(r"(?s)\A"), pattern, lit(r"\z"))


def _match_by_length(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    pattern_lengths = patterns.select(
        "pattern",
        length(replace("pattern", lit("%"))).alias("length"),
        col("pattern").contains("%").alias("open_ended"),
    )
    text_lengths = texts.select(length("text").alias("length"), "id", "count")
    length_stats = _aggregate_matches(
        text_lengths.unionByName(
            pattern_lengths.select("length"), allowMissingColumns=True
        ),
        "length",
    )
    # This unpartitioned window processes only one row per distinct length.
    length_window = Window.orderBy(desc("length"))
    length_stats = length_stats.withColumns(
        {
            "open_count": F.sum("match_count").over(length_window),
            "open_id": F.min("first_id").over(length_window),
        }
    )
    open_ended = col("open_ended")
    return (
        pattern_lengths.join(length_stats, "length")
        .select(
            "pattern",
            when(open_ended, col("open_count"))
            .otherwise(col("match_count"))
            .alias("match_count"),
            when(open_ended, col("open_id"))
            .otherwise(col("first_id"))
            .alias("first_id"),
        )
        .dropna(subset="first_id")
    )


def _aggregate_matches(matches: DataFrame, key: str) -> DataFrame:
    return matches.groupBy(key).agg(*_match_aggregates())


def _match_aggregates() -> list[Column]:
    return [F.sum("count").alias("match_count"), F.min("id").alias("first_id")]
