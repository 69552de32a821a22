"""Personal data against the rules in plain regular expressions."""

import re

from learnlog.llm import personal_data
from tests.llm.conftest import table

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up addresses and numbers.
TEXTS = [
    None, "", "nothing here", "mail a.b@c.example.org, x@y and p@q.r%s@t.u.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255",
    "pay 4539 1488 0343 6467 or 4539148803436468", "+1 (212) 555-0100 and +12345 67", "é😀 +49 30 901820 x@y.z 10.0.0.1",
    "9" * 5000, "a@b" + ".c" * 20000, "1 " * 30000, "a" * 50000, "1.2.3.4 " * 3000,
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def rule_abiding(text):
    found = []
    for rank, (kind, rule) in enumerate(RULES.items()):
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_rule_abiding_spans(spark, corpus):
    docs = table(spark, TEXTS).union(corpus.selectExpr("doc_id + 1000", "text"))
    for row in personal_data.find(docs).collect():
        assert [tuple(s) for s in row.base] == rule_abiding(row.text or ""), (row.text or "")[:80]
        assert set(row.base) <= set(row.spans)


def test_unusual_forms_are_added_and_order_numbers_stay(spark, corpus):
    # Made-up addresses and numbers.
    unusual = ["ask ann.b (at) host.example.org now", "ask ann [at] example [dot] org", "from 10[.]0[.]0[.]1 on", "paid 4539.1488.0343.6467 once", "call 0049 30 901820 soon"]
    clean = ["order 4539148803436468 sent", "part 4539.1488.0343.6468", "host 10[.]0[.]0[.]999", "number 00493090182011 of 2024-01-01 12:30", "meet (at) noon"]
    docs = table(spark, unusual + clean).union(corpus.selectExpr("doc_id + 1000", "text"))
    found = {r.doc_id: r for r in personal_data.find(docs).where("doc_id < 1000").collect()}
    texts = unusual + clean
    assert [[texts[i][s.start: s.end] for s in found[i].spans] for i in range(len(texts))] == [
        ["ann.b (at) host.example.org"], ["ann [at] example [dot] org"], ["10[.]0[.]0[.]1"], ["4539.1488.0343.6467"], ["0049 30 901820"], [], [], [], [], []]
    assert not any(r.base for r in found.values())


def test_surroundings_decide_on_equal_digits(spark, corpus):
    # Made-up numbers.
    pairs = [("call 0012-345678901 soon", "part no. 0012-345678901"), ("card 4539.1488.0343.6467", "order no: 4539.1488.0343.6467"), ("via 10[.]0[.]0[.]1", "version 10[.]0[.]0[.]1")]
    docs = table(spark, [t for pair in pairs for t in pair]).union(corpus.selectExpr("doc_id + 1000", "text"))
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find(docs).where("doc_id < 1000").collect()}
    assert found == {0: ["phone"], 1: [], 2: ["card"], 3: [], 4: ["ip"], 5: []}


def test_rare_kinds_and_tables_without_failing_spans(spark):
    # Made-up addresses and numbers: one kind fills the table, the others are unusual only.
    texts = ["ask ann (at) host.example.org", "call 0049 30 901820 soon", "paid 4539.1488.0343.6467 once"]
    docs = table(spark, texts).union(spark.range(1000, 31000).selectExpr("id", "concat('from 10.0.0.', id % 250, ' on')"))
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find(docs).where("doc_id < 1000").collect()}
    assert found == {0: ["email"], 1: ["phone"], 2: ["card"]}


def test_redaction_and_odd_tables(spark):
    docs = table(spark, ["write to a@b.example now", None, "clean"], spans=["x", "y", "z"])
    texts = {r.doc_id: r.text for r in personal_data.redact(personal_data.find(docs)).collect()}
    assert texts == {0: "write to [email] now", 1: None, 2: "clean"}
    assert personal_data.find(docs.limit(0)).count() == 0
