import re

from corpus import ODD, frame

from goldleaf.llm.exact_dedup import exact_duplicates


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((i, min(ids), len(ids)) for ids in groups.values() for i in ids)


def test_groups_equal_texts(spark):
    found = exact_duplicates(frame(spark, ODD)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == expected(ODD)
    assert {r.doc_id for r in found if r.kept} == {r.keep_id for r in found}


def test_shared_slots_change_nothing(spark):
    found = exact_duplicates(frame(spark, ODD), slots=1, prefix_chars=3).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == expected(ODD)


def test_one_of_repeated_rows_stays(spark):
    found = exact_duplicates(frame(spark, [ODD[0]] * 3 + [(None, ODD[0][1], "en", "a")])).collect()
    assert [r.kept for r in found].count(True) == 1
    assert {r.keep_id for r in found} == {1} and {r.group_size for r in found} == {4}


def test_carried_columns_and_empty_table(spark):
    docs = frame(spark, ODD)
    assert exact_duplicates(docs, carry=["kept", "digest"]).columns[:3] == ["doc_id", "kept", "digest"]
    assert exact_duplicates(docs.limit(0)).count() == 0
