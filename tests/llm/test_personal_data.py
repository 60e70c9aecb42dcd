"""Patterns against plain regular expressions, and what the random field adds.

All addresses, numbers and passwords here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm.personal_data import base_spans, document_personal_data, find_spans, mask_personal_data, train
from tests.llm.samples import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(kind: str, text: str) -> list[tuple[int, int]]:
    found = [m for m in re.finditer(PATTERNS[kind], text)]
    if kind == "ip":
        found = [m for m in found if all(int(part) <= 255 for part in m.group().split("."))]
    if kind == "phone":
        found = [m for m in found if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return [m.span() for m in found]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1.@-+ 20é", max_size=40))
def test_patterns_equal_plain_expressions(text):
    found = base_spans(text)
    for kind in PATTERNS:
        assert [(a, b) for k, a, b in found if k == kind] == plain(kind, text)


def test_cards_need_a_right_check_digit():
    assert base_spans("4111 1111 1111 1111") == [("card", 0, 19)]
    assert base_spans("4111 1111 1111 1112") == []


def test_the_field_adds_what_no_pattern_finds():
    text = "his password=5f0c9b7e21aa34d6e8 was sent on 2021-03-15 in version 4.2.1 and call (212) 555-0123 today"
    (base, spans), (_, none) = find_spans(train(), [text, "chapter 7 of 12, page 340"])
    assert base == [] and none == []
    assert [(kind, text[a:b]) for kind, a, b in spans][0] == ("secret", "5f0c9b7e21aa34d6e8")
    assert any(kind == "phone" for kind, _, _ in spans)


def test_masking(spark):
    docs = documents(spark, [(1, "write to bo.li@mail.example.com or 10.0.0.7", "a"), (2, "", "a")])
    rows = docs.select("doc_id", mask_personal_data(docs["text"], spark).alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "write to [email] or [ip]", 2: ""}


def test_secrets_without_digits_are_found():
    texts = ["login with password=correcthorse today", "The password: correcthorse", "a token = \"correcthorse\" of mine"]
    texts += ["open it with pwd:correcthorse", "see width=full color=red", "forgot the password of my account"]
    found = [[(kind, text[a:b]) for kind, a, b in spans] for text, (_, spans) in zip(texts, find_spans(train(), texts), strict=True)]
    assert found == [[("secret", "correcthorse")]] * 4 + [[], []]


def test_sentences_about_passwords_and_numbers():
    texts = ["my password is hunter2", "my ssn is 078-05-1120", "PIN 4821", "the password is wrong", "page 12 of 340"]
    found = [[(kind, text[a:b]) for kind, a, b in spans] for text, (_, spans) in zip(texts, find_spans(train(), texts), strict=True)]
    assert found == [[("secret", "hunter2")], [("identity", "078-05-1120")], [("secret", "4821")], [], []]


def test_long_numbers_and_long_runs_of_numbers():
    assert base_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert base_spans("9" * 5000 + ".1.1.1") == []
    text = " ".join(str(k * 7919 % 10007) for k in range(50_000))
    tracemalloc.start()
    find_spans(train(), [text + " password=5f0c9b7e21aa34d6e8"])
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def test_report_equals_plain_expressions(spark, tmp_path):
    texts = ["write to a.b@c.example.org, 10.0.0.7 or +1 (212) 555-0147", "card 4111 1111 1111 1111 and 10.0.0.300", None, "nothing"]
    documents(spark, [(k, text, "a") for k, text in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_personal_data(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        spans = [(a, kind, b) for kind in PATTERNS for a, b in plain(kind, text)]
        spans += [(m.start(), "card", m.end()) for m in re.finditer(r"4111 1111 1111 1111", text)]
        written = ",".join(f"{kind}:{a}:{b}" for a, kind, b in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(row.spans.split(","))
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[1] == k for s in spans) for k in ("email", "ip", "card", "phone"))
