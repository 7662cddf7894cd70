import math
import random
import re
from collections import Counter
from statistics import mean, stdev

from corpus import ODD, frame, prose

from goldleaf.llm.perplexity import classify_quality
from goldleaf.llm.quality_rules import apply_quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def shape(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def mixed_corpus():
    """Clean prose with even ids, the same with made-up litter with odd ones."""
    rng = random.Random(9)
    rows = []
    for i in range(100, 400):
        text = prose(rng, 120, longest=2)
        rows.append((i, re.sub(" ", "$$ ", text) if i % 2 else text, "xx", "a"))
    return rows


def test_shape_counts(spark):
    rows = ODD + [(20, "a b c a b c a b\n\nx *|\nx *|\n x", "en", "a"), (21, "a a a a a", "en", "a")]
    found = apply_quality_rules(frame(spark, rows), frame(spark, []).select("doc_id")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {
        i: shape(t) for i, t, *_ in rows}
    assert all(r.base_failed and not r.kept for r in found)


def test_both_classifiers_drop_litter_only(spark):
    rows = mixed_corpus()
    docs, trusted = frame(spark, rows), frame(spark, [r for r in rows if r[0] % 4 == 0]).select("doc_id")
    for judge in (apply_quality_rules, classify_quality):
        kept = {r.doc_id for r in judge(docs, trusted).collect() if r.kept}
        assert not any(i % 2 for i in kept)
        assert len(kept) >= 0.98 * sum(r[0] % 2 == 0 for r in rows)


def test_limit_stays_near_trusted_text(spark):
    docs = frame(spark, [r for r in mixed_corpus() if r[0] % 2 == 0])
    found = classify_quality(docs, docs.select("doc_id")).collect()
    trusted = [math.log(r.perplexity) for r in found]
    assert math.log(found[0].max_perplexity) < mean(trusted) + 6 * stdev(trusted)


def test_swapped_letters_of_other_scripts_are_noticed(spark):
    """Made-up Cyrillic prose, and the same with every letter moved by twelve places."""
    moved = lambda text, by: re.sub("[a-z]", lambda c: chr(ord(c[0]) - ord("a") + 0x430 + by), text)
    rng = random.Random(3)
    rows = [(i, moved(prose(rng, 120, longest=2), 12 * (i % 2)), "xx", "a") for i in range(100, 300)]
    docs, trusted = frame(spark, rows), frame(spark, [r for r in rows if r[0] % 4 == 0]).select("doc_id")
    kept = {r.doc_id for r in classify_quality(docs, trusted).collect() if r.kept}
    assert not any(i % 2 for i in kept) and len(kept) >= 95


def test_perplexity_of_odd_rows(spark):
    docs = frame(spark, ODD + [ODD[0]])
    nobody = docs.limit(0).select("doc_id")
    assert all(r.kept for r in classify_quality(docs, nobody).collect())
    found = classify_quality(docs, docs.select("doc_id")).collect()
    assert len(found) == len(ODD) + 1 and all(r.kept for r in found if r.doc_id in (3, 4))
    assert classify_quality(docs.limit(0), nobody).count() == 0
    assert apply_quality_rules(docs.limit(0), nobody).count() == 0
