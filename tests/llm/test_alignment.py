import hashlib
import os
import random
from collections import Counter

import numpy as np
from corpus import ODD, frame, prose
from tokenizers import Tokenizer

from goldleaf.llm.alignment import align_texts, merge_in_lockstep, piece_tokenizer
from goldleaf.llm.queries import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain_alignment(texts):
    """Groups and links per text from byte ranges alone, one text after another."""
    a_side = Tokenizer.from_file(A_FILE)
    a_side.encode_special_tokens = True
    encode_b, entries_b = piece_tokenizer(open(B_FILE, "rb").read())
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    alphabet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    found = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = encode_b(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in a_side.id_to_token(i)) for i in a]
        bytes_b = [entries_b[i] for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], []))
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b)]
        ranges = [list(zip([0, *side], side)) for side in ends]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for i, (_, stop) in zip(ids, side) if low < stop <= high]
                        for ids, side in zip((a, b), ranges)) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, (x, y) in zip(a, ranges[0]) for j, (v, w) in zip(b, ranges[1]) if x < w and v < y]
        found.append((groups, links))
    return found


def test_lockstep_equals_one_merge_from_the_start():
    rng = np.random.default_rng(1)
    ends = [np.unique(np.append(rng.integers(1, 5000, 2000), 5000)) for _ in range(2)]
    whole = merge_in_lockstep(*ends, np.array([0]))
    assert (merge_in_lockstep(*ends, np.arange(0, len(ends[0]), 7)) == whole).all()


def test_query_equals_a_plain_version(spark, scratch):
    rng = random.Random(4)
    texts = [text for _, text, _, _ in ODD if text is None or len(text) < 10_000]
    texts += ["<|endoftext|> <s>x</s>", "changed ▁ mark", "ﬁne  spaces\t\n\n", "日本語 Привет 👍🏽", " ", "a" * 3000]
    texts += [prose(rng, rng.randint(1, 400)) for _ in range(40)]
    texts += texts[-1:] * 5
    frame(spark, [(i, text, "en", "a") for i, text in enumerate(texts)]).write.parquet(f"{scratch}/documents.parquet")
    plain = plain_alignment(texts)
    counts = Counter(link for _, links in plain for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = {}
    for i, (groups, links) in enumerate(plain):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[i] = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                       sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                       hashlib.sha256(written.encode()).hexdigest() if links else "")
    assert sum(not links for _, links in plain) == 3  # NULL, empty, and the one that a tokenizer changes
    assert {r.doc_id: tuple(r)[1:] for r in token_alignment(spark, scratch).collect()} == expected


def test_long_text_repeated_rows_and_empty_table(spark, scratch):
    rng = random.Random(9)
    long = prose(rng, 250_000)  # over the size of a block
    rows = [(1, long, "en", "a"), (2, "short", "en", "a"), (1, long, "en", "a"), (None, "short", None, None)]
    found = align_texts(frame(spark, rows).coalesce(1), A_FILE, B_FILE).drop("links", "pairs").collect()
    assert len(long) > 1 << 20 and len(found) == 4
    by_id = {}
    for r in found:
        assert r.n_groups == r.groups.count("|") and r.n_a + r.n_b == r.groups.count(",") + 2 * r.n_groups
        assert by_id.setdefault(r.doc_id, r.groups) == r.groups
    frame(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert token_alignment(spark, scratch).count() == 0
