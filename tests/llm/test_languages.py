from collections import Counter

import numpy as np
import pytest

from tillsight.llm import languages
from tillsight.llm.languages import LETTER_VECTORS, TextEncoder, fit_languages, predict_language

SCHEMA = "doc_id long, text string, lang string, language int, score string"
WORDS = {
    "de": "der die das und nicht ein eine ist wir schon auch zwischen straße können heute morgen wasser".split(),
    "es": "el la los las pero muy también está nosotros mañana agua calle entre puede porque niño sobre".split(),
    "en": "the and not with this that water street between should could today tomorrow because child over".split(),
    "el": "και δεν είναι αυτό νερό δρόμος σήμερα αύριο παιδί γιατί μπορεί ανάμεσα πολύ εμείς πάνω στο".split(),
}


def sentences(language, n, seed):
    random = np.random.default_rng(seed)
    return [" ".join(random.choice(WORDS[language], random.integers(4, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(64, 3)


def naive_vector(encoder, text):
    rows = [c % LETTER_VECTORS + 1 if chr(c).isalpha() else 0 for c in map(ord, text.lower())]
    rows = [0, *rows, 0]
    rows = [r for i, r in enumerate(rows) if r or not i or rows[i - 1]]
    total = sum((np.prod([np.roll(encoder.vectors[0][r], p) for p, r in enumerate(rows[i:i + 3])], axis=0).astype(int)
                 for i in range(len(rows) - 2)), np.zeros(64, int))
    return total / np.linalg.norm(total)


@pytest.mark.parametrize("text", ["a", "Ab, c!  d", "  Straße 12 — Ωmega", "漢字 かな", "x" * 50, "İstanbul \ud800 ab"])
def test_a_text_is_the_sum_of_its_bound_runs(encoder, text):
    assert np.allclose(encoder.vector(text), naive_vector(encoder, text), atol=1e-6)


def test_long_texts_count_the_same_runs_in_pieces(encoder, monkeypatch):
    text = "Once  upon a time, 3 bears... lived. " * 9
    whole = dict(zip(*map(np.ndarray.tolist, encoder.count_runs(text))))
    for size in (1, 2, 5, 37, len(text)):
        monkeypatch.setattr(languages, "PIECE", size)
        assert dict(zip(*map(np.ndarray.tolist, encoder.count_runs(text)))) == whole


def test_held_out_sentences_get_their_language(spark):
    train = [(i, t, lang, 0, "") for lang in WORDS for i, t in enumerate(sentences(lang, 60, 1))]
    profiles = fit_languages(spark.createDataFrame(train, SCHEMA).repartition(7))
    assert profiles.languages == sorted(WORDS)
    held_out = [(i, t, lang, 0, "") for lang in WORDS for i, t in enumerate(sentences(lang, 50, 2))]
    got = predict_language(spark.createDataFrame(held_out, SCHEMA), profiles, column="found").collect()
    right = Counter(r["lang"] for r in got if r["found"]["language"] == r["lang"])
    assert sum(right.values()) >= 196
    assert all(0 <= r["found"]["score"] <= 1 for r in got)


def test_profiles_do_not_depend_on_the_split_of_the_rows(spark):
    rows = spark.createDataFrame([(i, t, lang, 0, "") for lang in WORDS for i, t in enumerate(sentences(lang, 30, 3))], SCHEMA)
    one, many = fit_languages(rows.coalesce(1)), fit_languages(rows.repartition(9))
    assert (one.prototypes == many.prototypes).all() and (one.common == many.common).all()


def test_texts_without_letters_and_tables_without_languages(spark):
    odd = spark.createDataFrame([(1, None, "de", 0, ""), (2, "", None, 0, ""), (None, "12 !", "en", 0, ""),
                                 (4, "wasser", None, 0, ""), (4, "wasser", None, 0, "")], SCHEMA)
    nothing = fit_languages(odd)
    assert nothing.languages == []
    got = predict_language(odd, nothing, column="found").collect()
    assert [tuple(r["found"]) for r in got] == [("und", 0.0)] * 5
    single = fit_languages(spark.createDataFrame([(1, "das wasser", "de", 0, "")], SCHEMA))
    got = predict_language(odd, single, column="found").collect()
    assert [r["found"]["language"] for r in got] == ["und", "und", "und", "de", "de"]
    assert predict_language(odd.limit(0), single).count() == 0
