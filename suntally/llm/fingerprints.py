"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004), in pure Spark SQL.

The lexicon holds terms with mid-range inverse document frequency (IDF): more common terms are not discriminative, and
rarer ones are mostly noise. A document's signature is the hash of its sorted distinct lexicon terms, so it ignores word
order and edits outside the lexicon. A single edit to a lexicon term changes it, so signatures are also computed for
many random subsets of the lexicon, most of which that edit does not affect. Subset sizes decrease geometrically, so a
document of any length has some subsets with only a few of its terms, and similarity falls gradually as text changes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.llm.frames import (
    DOC_KEY,
    join_doc_attributes,
    select_keyed_texts,
    let,
    materialize,
    text_or_empty,
)
from suntally.session import broadcast_if_small

TERM_PATTERN = r"[\p{L}\p{N}]+"
N_SUBSETS = 96
SUBSET_RATIO = 0.93
LEXICON_BROADCAST_BYTES = 32 * 2**20


def build_lexicon(
    docs: DataFrame, *, min_idf: float = 1.3, max_idf: float = 4.0
) -> DataFrame:
    """Return ``term`` and ``idf``, log10(row count / document frequency), for terms within the IDF range.

    Terms are lowercased runs of letters and digits. The default range is 1 document in 20 to 1 in 10,000, so the
    lexicon stays bounded as the corpus grows. All rows are counted, including duplicates and rows without text.
    """
    idf = F.log10(F.lit(docs.count()) / F.col("count"))
    frequencies = (
        docs.select(F.explode(_extract_terms()).alias("term")).groupBy("term").count()
    )
    return materialize(
        frequencies.select("term", idf.alias("idf")).where(
            F.col("idf").between(min_idf, max_idf)
        )
    )


def with_fingerprints(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. See ``fingerprint_texts`` for the format."""
    return join_doc_attributes(
        docs, fingerprint_texts(select_keyed_texts(docs), lexicon, DOC_KEY)
    )


def fingerprint_texts(
    texts: DataFrame, lexicon: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the key columns and a ``fingerprint`` for each distinct combination of keys and ``text``.

    A fingerprint lists the hexadecimal id and signature of each subset in which the text has a term. Id 00 comes first
    and covers the whole lexicon. A text with no lexicon terms, such as a null or empty one, has only that entry, hashed
    from its full content, so it matches only identical texts. Input already partitioned by one of the key columns is
    not shuffled again, as long as the lexicon is small enough to broadcast.
    """
    key_aliases = [f"key_{i}" for i in range(len(key_cols))]
    keyed_texts = texts.select(
        *(texts[key].alias(name) for key, name in zip(key_cols, key_aliases)),
        text_or_empty().alias("text"),
    )
    terms = keyed_texts.withColumn("content", F.xxhash64("text")).select(
        *key_aliases, "content", F.posexplode_outer(_extract_terms())
    )
    lexicon_hashes = broadcast_if_small(
        lexicon.select(F.xxhash64("term").alias("term")), LEXICON_BROADCAST_BYTES
    )
    # Always keep each text's first row so that texts without lexicon terms are not dropped.
    filtered_terms = terms.join(
        lexicon_hashes, F.xxhash64("col") == F.col("term"), "left"
    ).where("term IS NOT NULL OR nvl(pos, 0) = 0")
    term_sets = filtered_terms.groupBy(*key_aliases, "content").agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )
    full_signature = F.when(F.size("terms") > 0, F.xxhash64("terms")).otherwise(
        F.col("content")
    )
    entries = F.array_prepend(
        _subset_entries(F.col("terms")), F.lpad(F.hex(full_signature), 18, "0")
    )
    return term_sets.select(
        *(F.col(name).alias(key) for key, name in zip(key_cols, key_aliases)),
        F.array_join(entries, " ").alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures over subsets present in either fingerprint; 1 if they are equal."""
    entries = F.split(left, " "), F.split(right, " ")
    subset_ids = F.array_distinct(
        F.transform(F.concat(*entries), lambda entry: F.left(entry, F.lit(2)))
    )
    return F.size(F.array_intersect(*entries)) / F.size(subset_ids)


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TERM_PATTERN), 0)
    )


def _subset_of(term: Column) -> Column:
    """Map a term hash to its subset id. The mapping is monotonic, so each subset is contiguous in sorted terms."""
    uniform = F.greatest(0.5 - term.cast("double") / 2.0**64, F.lit(2.0**-64))
    return F.least(
        F.floor(F.log(uniform) / math.log(SUBSET_RATIO)) + 1, F.lit(N_SUBSETS)
    )


def _subset_entries(terms: Column) -> Column:
    def build_entry(subset_ids: Column, start: Column, end: Column) -> Column:
        signature = F.pmod(
            F.xxhash64(F.slice(terms, start + 1, end - start)), F.lit(2**24)
        )
        return F.lpad(F.hex(subset_ids[start] * 2**24 + signature), 8, "0")

    def build_entries(subset_ids: Column) -> Column:
        boundaries = F.transform(
            subset_ids,
            lambda subset_id, i: F.when(
                ~subset_id.eqNullSafe(F.get(subset_ids, i - 1)), i
            ),
        )
        return let(
            F.array_compact(boundaries),
            lambda starts: F.transform(
                starts,
                lambda start, i: build_entry(
                    subset_ids, start, F.coalesce(F.get(starts, i + 1), F.size(terms))
                ),
            ),
        )

    return let(F.transform(terms, _subset_of), build_entries)
