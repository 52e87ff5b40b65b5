import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from suntally.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.comparing import values
from tests.llm.corpora import assert_other_columns_kept, make_documents, random_text

RNG = random.Random(6)
VOCABULARY = sorted(set(random_text(RNG, 1500).split()))
BASE = RNG.sample(VOCABULARY, 200)
VARIANTS = {
    "base": " ".join(BASE),
    "reordered": "The " + ", ".join(reversed(BASE * 500)).upper() + " zzz1",
    "a tenth new": " ".join(BASE[:180] + RNG.sample(VOCABULARY, 20)),
    "half new": " ".join(BASE[:100] + RNG.sample(VOCABULARY, 100)),
    "unrelated": " ".join(RNG.sample(sorted(set(VOCABULARY) - set(BASE)), 200)),
    "null": None,
    "empty": "",
    "no known term": "zzz2",
}
TEXTS = [
    *VARIANTS.values(),
    *("the " + " ".join(RNG.sample(VOCABULARY, 80)) for _ in range(91)),
]
ROWS = [*enumerate(TEXTS[1:]), (None, TEXTS[0]), (None, TEXTS[0])]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, ROWS)


@pytest.fixture(scope="module")
def lexicon(docs):
    return build_lexicon(docs, min_idf=0.5, max_idf=1.9)


@pytest.fixture(scope="module")
def fingerprints(docs, lexicon) -> dict:
    fingerprint_by_text = dict(
        values(with_fingerprints(docs, lexicon), "text", "fingerprint")
    )
    return {name: fingerprint_by_text[text] for name, text in VARIANTS.items()}


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(
        term
        for _, text in ROWS
        for term in set(re.findall(r"\w+", (text or "").lower()))
    )
    idf = {term: math.log10(len(ROWS) / count) for term, count in doc_freqs.items()}
    expected = {term: value for term, value in idf.items() if 0.5 <= value <= 1.9}
    assert dict(values(lexicon, "term", "idf")) == pytest.approx(expected)
    assert not {"the", "zzz1"} & expected.keys()


def test_fingerprint_ignores_order_case_repetition_and_non_lexicon_terms(fingerprints):
    assert fingerprints["reordered"] == fingerprints["base"]


def test_texts_without_lexicon_terms_match_only_identical_texts(fingerprints):
    assert (
        fingerprints["null"] == fingerprints["empty"] != fingerprints["no known term"]
    )


def test_similarity_decreases_as_more_terms_are_replaced(spark, fingerprints):
    names = ["base", "a tenth new", "half new", "unrelated", "empty"]
    scores = (
        fingerprint_similarity(F.lit(fingerprints["base"]), F.lit(fingerprints[name]))
        for name in names
    )
    identical, tenth_replaced, half_replaced, unrelated, empty = (
        spark.range(1).select(*scores).first()
    )
    assert 1 == identical > tenth_replaced > half_replaced > unrelated == empty == 0


def test_fingerprints_every_row_without_python_udfs(docs, lexicon):
    result = with_fingerprints(docs, lexicon)
    assert result.where(F.isnotnull("fingerprint")).count() == len(ROWS)
    assert not re.findall(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    assert_other_columns_kept(result)


def test_empty_table(spark):
    empty_df = make_documents(spark, [])
    assert with_fingerprints(empty_df, build_lexicon(empty_df)).count() == 0


def spark_hash(*parts: str | int) -> int:
    """Reproduce Spark's ``xxhash64``, in which the hash of each part seeds the next."""
    digest = 42
    for part in parts:
        data = (
            part.encode()
            if isinstance(part, str)
            else part.to_bytes(8, "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - (digest >> 63 << 64)


def test_fingerprints_match_reference_implementation(docs, lexicon):
    lexicon_terms = {row.term for row in lexicon.collect()}
    for text, fingerprint in values(
        with_fingerprints(docs, lexicon), "text", "fingerprint"
    ):
        term_hashes = sorted(
            map(
                spark_hash,
                lexicon_terms & set(re.findall(r"\w+", (text or "").lower())),
            )
        )
        subsets = defaultdict(list)
        for term_hash in term_hashes:
            subsets[
                next((n for n in range(1, 96) if 0.5 - term_hash / 2**64 > 0.93**n), 96)
            ].append(term_hash)
        full_hash = spark_hash(*term_hashes or [text or ""]) % 2**64
        entries = (
            f"{subset_id:02X}{spark_hash(*members) % 2**24:06X}"
            for subset_id, members in sorted(subsets.items())
        )
        assert fingerprint.split(" ") == [f"00{full_hash:016X}", *entries]
