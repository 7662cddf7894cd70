import random

from corpus import ODD, frame, prose

from goldleaf.llm.repeated_passages import remove_repeated_passages


def brute(rows):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = b"\x01" * 100
            seen.add(window)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        result[doc_id] = (sum(gone), len(gone.replace(b"\0", b" ").split()), kept)
    return result


def test_matches_brute_force(spark):
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (15, 20, 30, 60)]
    line = "a line that very many documents share "
    rows = [row for row in ODD if row[0] != 6] + [(6, "lorem ipsum " * 40, "la", "b"), (10, "x" * 700, "en", "a")]
    for doc_id in range(20, 60):
        parts = [prose(rng, rng.randint(1, 30)) for _ in range(3)]
        text = rng.choice(passages).join(parts[:2]) + line + rng.choice(passages)[rng.randint(0, 50):] + parts[2]
        rows.append((doc_id, text, "en", "a"))
    found = remove_repeated_passages(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute(rows)
    assert sum(r.n_removed for r in found) > 5000


def test_odd_tables(spark):
    text = prose(random.Random(1), 100)
    found = remove_repeated_passages(frame(spark, [(None, text, "en", "a"), (1, text, "en", "a")])).collect()
    assert all(bytes(r.kept).decode() == text for r in found)
    assert remove_repeated_passages(frame(spark, ODD).limit(0)).count() == 0
