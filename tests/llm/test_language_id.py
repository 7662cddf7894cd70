import random

import numpy as np
from corpus import ODD, frame

from goldleaf.llm.language_id import codewords, identify_languages

VOCABULARY = {"en": "the of and with from that this", "de": "der die und nicht mit sich auf", "fr": "les une dans pour avec est que"}


def texts(seed, first):
    rng = random.Random(seed)
    return [(first + i, " ".join(rng.choices(VOCABULARY[lang].split(), k=30)), lang, "a")
            for i, lang in enumerate(list(VOCABULARY) * 20)]


def test_held_out_texts(spark):
    known = frame(spark, texts(1, 0) + [(99, "no language", None, "a")])
    asked = texts(2, 100)
    found = {r.doc_id: r for r in identify_languages(frame(spark, asked), known).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in asked)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_rows(spark):
    docs = frame(spark, ODD + [(50, "123 !?", "en", "a"), (51, "½ ② Ⅳ", "en", "a")])
    found = {r.doc_id: r for r in identify_languages(docs, docs).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {3, 4, 5, 50, 51}
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).count() == 0


def test_codewords_differ_in_half_their_bits():
    for languages in (2, 4, 9, 30):
        words = codewords(languages)
        distances = (words[:, None] != words[None]).sum(axis=2)[~np.eye(languages, dtype=bool)]
        assert distances.min() >= max(8, languages) // 2
