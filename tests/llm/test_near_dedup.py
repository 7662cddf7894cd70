import random
import re

import xxhash
from corpus import ODD, frame, prose

from goldleaf.llm.components import connected_components
from goldleaf.llm.simhash import near_duplicates


def simhash(text, words):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = list(ODD)
    for base in range(6):
        words = prose(rng, 300).split()
        for copy in range(12):
            words[rng.randrange(300)] = "changed"
            rows.append((100 * (base + 1) + copy, " ".join(words), "en", "a"))
    prints = {i: simhash(t, 3) for i, t, *_ in rows}
    roots = components(prints, 3)
    found = near_duplicates(frame(spark, rows), 3, 3).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: format(p, "016x") for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == roots
    assert len(set(roots.values())) < len(rows) - 10
    assert near_duplicates(frame(spark, rows).limit(0), 3, 3).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == len(roots)
    assert roots == ({i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200})
