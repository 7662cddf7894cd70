import os
import random
from pathlib import Path

import pytest
from corpus import ODD, frame, prose
from pyspark.sql import functions as F

from goldleaf.llm.mixing import TOLERANCE, mix_documents
from goldleaf.llm.text import estimated_tokens, text_of
from goldleaf.llm.tokens import text_encoder


def words():
    return F.regexp_count(text_of("text"), F.lit(r"\w+"))


def test_expected_shares_meet_the_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(5, 50)), rng.choices("xyz", (6, 3, 1))[0], rng.choices("ab", (8, 2))[0]) for i in range(600)]
    mixed = mix_documents(frame(spark, rows), {"source": F.col("source"), "lang": F.col("lang")}, words(),
                          {"source": 0.0, "lang": 0.5}).collect()
    assert {r.off_target <= TOLERANCE for r in mixed} == {True}
    assert len(mixed) == 600 and max(r.probability for r in mixed) == pytest.approx(1)
    total = sum(r.n_tokens * r.probability for r in mixed)
    for dimension, power in (("source", 0.0), ("lang", 0.5)):
        tokens, share = {}, {}
        for r in mixed:
            tokens[r[dimension]] = tokens.get(r[dimension], 0) + r.n_tokens
            share[r[dimension]] = share.get(r[dimension], 0) + r.n_tokens * r.probability / total
        target = {k: n ** power / sum(m ** power for m in tokens.values()) for k, n in tokens.items()}
        assert share == pytest.approx(target, rel=0.01)
    drawn = sum(r.n_tokens for r in mixed if r.sampled)
    assert drawn == pytest.approx(total, rel=0.15)


def test_stray_row_leaves_the_others_their_share(spark):
    rows = [(i, "a b c d e f g h i j", "x" if i % 4 else "y", "s") for i in range(2000)]
    mix = lambda rows: {r.doc_id: r.probability for r in mix_documents(
        frame(spark, rows), {"source": F.col("source"), "lang": F.col("lang")}, words(), {"source": 0.8, "lang": 0.8}).collect()}
    alone, beside = mix(rows), mix([*rows, (2000, "a b c", "z", "t")])
    assert beside.pop(2000) == 1
    assert beside == pytest.approx(alone, rel=0.01)


def test_odd_rows(spark):
    docs = frame(spark, ODD + [ODD[0]])
    mix = lambda d: mix_documents(d, {"source": F.col("source")}, words(), {"source": 1.0}, carry=["kept"])
    found = mix(docs).collect()
    assert len(found) == len(ODD) + 1 and all(r.sampled for r in found if r.n_tokens == 0)
    assert mix(docs.limit(0)).count() == 0


def test_contradicting_targets_end(spark):
    rows = [(i, "a b c", "x", "s") for i in range(9)] + [(i, "a b c", "y", "t") for i in range(9, 12)]
    found = mix_documents(frame(spark, rows), {"source": F.col("source"), "lang": F.col("lang")}, words(),
                          {"source": 0.0, "lang": 1.0}).collect()
    assert len(found) == 12 and all(0 < r.probability <= 1 for r in found)
    assert {r.off_target > TOLERANCE for r in found} == {True}


def test_estimated_tokens_follow_the_tokenizer(spark):
    encode = text_encoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"))
    texts = ["The committee will consider its options for the next year.", "El niño está aquí y mañana volverá con más información.",
             "Die Regierung überprüft größere Änderungen für öffentliche Gebäude.", "Правительство рассматривает изменение закона.",
             "政府正在考虑明年修改法律的可能性。", "政府は来年法律を改正する。", "x = {'a': [1, 2, 30000]}"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", estimated_tokens(text_of("text")).alias("n")).collect()
    for row in found:
        assert 0.6 < row.n / len(encode(row.text)) < 1.5, row.text
