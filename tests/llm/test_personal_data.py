"""Personal data against plain regular expressions. All texts and identifiers are made up for the test."""

import random
import re

from shelfwise.llm.personal_data import find_formats, find_personal_data, redacted

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(t - 9 * (t > 9) for t in twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in KINDS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def texts():
    rng = random.Random(8)
    parts = ["a", "b_c", "@", ".", "..", " ", "  ", "-", "+", "1", "25", "256", "é", "𝟘", "\n", "(", "x@y.z", "10.0.0.1", "0010.1.2.3",
             "4111 1111 1111 1111", "5500-0000-0000-0004", "+49 (30) 123-4567", "%", "a.b@c-d.e.f", "_"]
    return [None, "", "1" * 50_000, "a" * 50_000 + "@", "a@b" + ".c" * 5000, "1 " * 20_000, "+1" + " " * 50_000 + "2",
            *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500))]


def test_formats_equal_plain_expressions(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, base string")).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        assert [(s.kind, s.start, s.end) for s in found[i].base] == expected(text), text[:200]
        assert all(s.value == text[s.start:s.end] for s in found[i].spans)
        assert found[i].spans[:len(found[i].base)] == found[i].base


def test_contexts_find_identifiers_without_a_format(spark):
    rows = [(i, f"some words, pay with card 4111 1111 1111 11{i:02d} or paypal{i}@mail.example today") for i in range(100)]
    rows += [(200 + i, f"member @user{i}@x.example or member x") for i in range(9)]
    rows += [(300, "pay with card 4111 1111 1111 1112 now"), (301, "in the year 20251231 it rained"), (301, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cards = [(i, f"call {'+'}49 30 1234{i:03d} soon") for i in range(20)] + [(50, "call 0049301234567 soon")]
    assert find_personal_data(docs).count() == len(rows)
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(cards, "doc_id long, text string")).collect()}
    assert all(s[0].kind == "phone" for i, s in found.items() if i < 50)


def test_contexts_find_new_shapes(spark):
    """Numbers of staff, passports and accounts, made up for the test, have no format of their own."""
    texts = [f"please contact {name}{i}@mail.example today" for i, name in enumerate(["ann", "bo", "cy", "di"] * 5)]
    texts += [f"please contact EMP-{i:05d} today" for i in range(10)]  # introduced like emails
    texts += [f"the badge EMP-{i:05d} was lost" for i in range(50, 60)]  # of a shape found so
    texts += [f"the badge X{1234567 + i} was lost" for i in range(5)]  # introduced like these
    texts += [f"her passport X{2234567 + i} is new" for i in range(12)]
    texts += [f"contact DE{10 + i} 3704 0044 0532 0130 {i:02d} today" for i in range(4)]
    planted = len(texts)
    texts += [f"in total {10_000 + 37 * i} people came" for i in range(200)]
    texts += [f"it rained on 2025-12-{i:02d} again" for i in range(10, 29)] + ["contact 20251 people"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        value = re.search(r"\S+@\S+|DE[0-9 ]+[0-9]|\S*[0-9]{5}\S*", text)
        assert found[i] == ([value[0]] if i < planted else []), text


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "Mail é a.b@c.de, from 10.0.0.1!", "t"), (1, None, "t"), (None, "x@y.zz", None), (3, "nothing", "u"), (3, "nothing", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = sorted(redacted(docs).collect(), key=str)
    assert out == sorted([(1, "Mail é [email], from [ip]!", "t"), (1, None, "t"), (None, "[email]", None),
                          (3, "nothing", "u"), (3, "nothing", "u")], key=lambda r: str(docs.sparkSession.createDataFrame([r], docs.schema).first()))
    assert redacted(docs.limit(0)).count() == 0


def test_the_whole_word_before_is_read(spark):
    """Made-up contexts: a long word, white space of all kinds, and none."""
    long_word = "Kennung" * 20
    texts = [f"x {long_word} \t\n\x0b\f\r a@b.de", f"{long_word}{' ' * 60}a@b.de", "a@b.de", " \n a@b.de"]
    found = find_formats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.base[0].before for r in found] == [long_word.lower(), long_word.lower(), "", ""]
