"""Exposes a search index as a SQL table function."""

from pyspark.sql import DataFrame

from larder.functions.text import fold_case_sql
from larder.operators.substrings import GRAM_WIDTH

# Predicate pushdown requires a list of constants, so the IN list has a fixed length. A phrase that needs more
# trigrams than this falls back to a full index scan.
_LISTED_GRAMS = 32


def register_search_function(name: str, index: DataFrame) -> None:
    """Register ``name(phrase)``, which returns the ``id`` of every row containing the phrase, ignoring case.

    Every third trigram plus the last one covers the phrase, which matches when they all align on the same start
    position. A null phrase, or one shorter than a trigram, returns no rows.
    """
    key_columns = [column for column in index.columns if column not in ("pos", "gram")]
    last_offset = f"(length(phrase) - {GRAM_WIDTH})"
    starts = range(0, _LISTED_GRAMS * GRAM_WIDTH, GRAM_WIDTH)
    in_list = ", ".join(
        f"substr(phrase, least({start}, {last_offset}) + 1, {GRAM_WIDTH})"
        for start in starts
    )
    offsets = f"array_union(sequence(0, greatest({last_offset}, 0), {GRAM_WIDTH}), array({last_offset}))"
    index.createOrReplaceTempView(f"{name}_index")
    index.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_folded(phrase STRING) RETURNS TABLE (id BIGINT) RETURN
        SELECT DISTINCT {key_columns[0]}
        FROM (
            SELECT *, phrase AS sought, {offsets} AS offsets FROM {name}_index
            WHERE gram IN ({in_list}) OR length(phrase) > {_LISTED_GRAMS * GRAM_WIDTH}
        ) LATERAL VIEW explode(offsets) AS shift
        WHERE gram = substr(sought, shift + 1, {GRAM_WIDTH})
        GROUP BY {", ".join(key_columns)}, pos - shift HAVING count(*) = max(size(offsets))
        """)
    index.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(phrase STRING) RETURNS TABLE (id BIGINT) "
        f"RETURN SELECT id FROM {name}_folded({fold_case_sql('phrase')})"
    )
