import hashlib
import random
import re

from corpus import LONG, ODD, frame, prose

from goldleaf.llm.personal_data import KINDS, find_personal_data
from goldleaf.llm.queries import personal_data

# All personal data here is made up for the test.


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def plain_spans(text):
    """Spans of known form, by plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, test) in kinds.items()
            for m in re.finditer(pattern, text or "") if test(m[0])]


def card(rng, valid=True):
    head = "4" + "".join(rng.choices("0123456789", k=14))
    return head + next(d for d in "0123456789" if luhn(head + d) == valid)


def odd_texts(rng):
    """Runs of the characters that the patterns are made of, and a few tricky cases."""
    texts = [None, "", "a@b@c.de", "a@b.c._d@e.f@g.h", "1.2.3.4.5.6.7.8", "1.2.3.256 0.0.00255.1", "+1 (555) 555-0100.", "😀é x@y.zz",
             "4111 1111 1111 1111-", "4111-1111-1111-1112", "9" * 9000, "a" * 10_000, "1 " * 100_000, "a@b" + ".c" * 20_000, LONG + "me@home.org"]
    for alphabet in ("ab.@-_", "0123.", "019 -", "+01 ().-x", "a1.@+ -("):
        texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(60)]
    return texts + [f"pay {card(rng)} now" for _ in range(20)]


def test_query_equals_plain_expressions(spark, scratch):
    texts = odd_texts(random.Random(8))
    texts += texts[-3:]
    frame(spark, [(i, text, "en", "a") for i, text in enumerate(texts)]).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal_data(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans, row = plain_spans(text), found[i]
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(k == kind for k, _, _ in spans) for kind in ("email", "ip", "card", "phone")], text
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert row.spans.startswith(written)


def test_labelers_decide_about_unknown_forms(spark):
    """Numbers that fail the card test and names are found where known data shows what such spans look like."""
    rng = random.Random(1)
    texts = {}
    for i in range(0, 400, 4):
        contact = f"mail {prose(rng, 1)}@example.com"
        texts[i] = f"{prose(rng, 20)} {contact} card {card(rng)} {prose(rng, 20)}", None
        texts[i + 1] = f"{prose(rng, 20)} {contact} card {card(rng, valid=False)} {prose(rng, 20)}", "number"
        texts[i + 2] = f"{prose(rng, 20)} {contact} dear Mrs Maria {prose(rng, 1).title()}, {prose(rng, 20)}", "name"
        texts[i + 3] = f"{prose(rng, 20)} release 2024-01-{rng.randint(10, 28)}.{rng.randint(1, 9)} {prose(rng, 20)}", None
    found = {r.doc_id: [KINDS[s.kind].name for s in r.spans]
             for r in find_personal_data(frame(spark, [(i, text, "en", "a") for i, (text, _) in texts.items()])).collect()}
    hits = sum(kind in found[i] for i, (_, kind) in texts.items() if kind)
    false = sum(bool({"number", "name", "written_email"} & set(found[i])) for i, (_, kind) in texts.items() if not kind)
    assert hits >= 190 and false <= 2


def test_odd_rows(spark):
    long = (10, "a" * 2_000_000, "en", "a")  # would take hours if every place in it were a new start
    found = find_personal_data(frame(spark, ODD + [ODD[0], long])).collect()
    assert len(found) == len(ODD) + 2 and all(r.spans == [] for r in found)
    assert find_personal_data(frame(spark, [])).count() == 0
