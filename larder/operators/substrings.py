"""Substring matching of many terms against many texts using equi-joins.

Substrings are extracted from the texts and joined to the terms, so a text is never compared with a term it
does not contain. The cost grows with the sum of the two input sizes rather than their product.

``texts`` has a ``text`` column, and its other columns form a non-null unique key. ``terms`` has distinct
values in a ``term`` column. Matching is case-sensitive, so normalize the case of both first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    substr,
    when,
)

from larder.functions.text import grams
from larder.operators.joins import (
    JoinSide,
    measured,
    prepare_join_side,
    skew_join,
    repartition_for_fanout,
    filter_by_keys,
)

GRAM_WIDTH = 3
_BLOCK_LENGTH = 64


def trigram_postings(texts: DataFrame) -> DataFrame:
    """Return the key columns, 1-based ``pos`` and ``gram`` for every trigram of every text."""
    postings = texts.select(
        *_key_columns(texts), posexplode(grams("text", GRAM_WIDTH)).alias("pos", "gram")
    )
    return postings.withColumn("pos", col("pos") + 1)


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row with the key columns and ``term`` for each non-empty term found in each text."""
    terms = measured(terms.select("term"))
    return _match_short_terms(texts, terms).unionByName(
        _match_long_terms(texts, terms, None)
    )


def find_short_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Like ``find_terms``, but only for terms of one or two characters."""
    return _match_short_terms(texts, measured(terms.select("term").where(~_is_long())))


def find_long_terms(
    texts: DataFrame, terms: DataFrame, postings: DataFrame | None = None
) -> DataFrame:
    """Like ``find_terms``, but only for terms of three or more characters. Uses stored ``postings`` if given."""
    return _match_long_terms(
        texts, measured(terms.select("term").where(_is_long())), postings
    )


def _match_short_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    key_columns = _key_columns(texts)
    short_grams = array_distinct(
        concat(*(grams("text", width) for width in range(1, GRAM_WIDTH)))
    )
    candidates = repartition_for_fanout(texts, *key_columns).select(
        *key_columns, explode(short_grams).alias("term")
    )
    return skew_join(candidates, terms.where(~_is_long()), ["term"], "left_semi")


def _match_long_terms(
    texts: DataFrame, terms: DataFrame, postings: DataFrame | None
) -> DataFrame:
    """Match terms by extracting a substring of each term's length wherever its prefix trigram occurs."""
    terms = terms.where(_is_long())
    prefix = left("term", lit(GRAM_WIDTH)).alias("gram")
    prefixes = prepare_join_side(
        terms.groupBy(prefix).agg(collect_set(F.length("term")).alias("_lengths"))
    )
    starts = (
        _find_starts_by_scan(texts, prefixes)
        if postings is None
        else _find_starts_by_index(texts, prefixes, postings)
    )
    candidates = (
        starts.withColumn("_length", explode("_lengths"))
        .where(col("pos") + col("_length") - 1 <= col("_end"))
        .select(
            *_key_columns(texts),
            _substring_from_blocks(
                col("_blocks"), col("pos") - 1, col("_length")
            ).alias("term"),
        )
    )
    return skew_join(candidates, terms, ["term"], "left_semi").distinct()


def _find_starts_by_scan(texts: DataFrame, prefixes: JoinSide) -> DataFrame:
    """Find candidate start positions by scanning all texts.

    Trigram rows carry their text only in a broadcast join, since a shuffle would copy it once per trigram.
    """
    key_columns = _key_columns(texts)
    texts = repartition_for_fanout(texts, *key_columns)
    if prefixes.is_broadcast:
        return trigram_postings(_split_into_blocks(texts)).join(prefixes.rows, "gram")
    return skew_join(trigram_postings(texts), prefixes.rows, ["gram"]).join(
        _split_into_blocks(texts), key_columns
    )


def _find_starts_by_index(
    texts: DataFrame, prefixes: JoinSide, postings: DataFrame
) -> DataFrame:
    """Find candidate start positions in the prefix trigrams' postings, reading only the texts they reference."""
    key_columns = _key_columns(texts)
    prefix_postings = filter_by_keys(postings, prefixes.rows.select("gram"))
    starts = measured(skew_join(prefix_postings, prefixes.rows, ["gram"]))
    return _split_into_blocks(
        filter_by_keys(texts, starts.select(key_columns[0]))
    ).join(starts, key_columns)


def _split_into_blocks(texts: DataFrame) -> DataFrame:
    blocks = regexp_extract_all("text", lit(f"(?s).{{1,{_BLOCK_LENGTH}}}"), 0)
    return texts.withColumns({"_blocks": blocks, "_end": F.length("text")})


def _substring_from_blocks(blocks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from a text split into blocks, which avoids scanning a long string from its start."""
    first_block = (start / _BLOCK_LENGTH).cast("int")
    offset = start % _BLOCK_LENGTH
    spanned_blocks = F.slice(
        blocks, first_block + 1, ((offset + length) / _BLOCK_LENGTH).cast("int") + 1
    )
    text = when(offset + length <= _BLOCK_LENGTH, get(blocks, first_block)).otherwise(
        concat_ws("", spanned_blocks)
    )
    return substr(text, offset + 1, length)


def _is_long() -> Column:
    return F.length("term") >= GRAM_WIDTH


def _key_columns(texts: DataFrame) -> list[str]:
    return [column for column in texts.columns if column != "text"]
