"""Personal data against plain patterns in Python. All addresses, numbers and names are made up for the tests."""

import hashlib
import os
import random
import re
import time

import duckdb

from timeledger.llm.personal_data import BASE_KINDS, document_personal_data, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
             "card": lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 9 <= len(digits(m)) <= 15}
    return [(kind, *m.span()) for kind in BASE_KINDS for m in re.finditer(PLAIN[kind], text or "") if valid[kind](m[0])]


def found(spark, texts, kinds=BASE_KINDS):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    result = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in kinds] for r in find_personal_data(rows).collect()}
    return [result[k] for k in range(len(texts))]


def test_equals_plain_patterns_on_random_texts(spark):
    random.seed(3)
    pieces = ["a@b.c", "a@b", "@", ".", "..", "x.y+z", "é", "🙂", " ", "-", "+", "+1 (555) 555-0100", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "1.2.3.4", "256.1.1.1", "0001.2.3.255", ".5", "5", "12345", "(", ")", "\n", "000000000000000", "A"]
    texts = ["".join(random.choices(pieces, k=random.choice([2, 5, 12, 30]))) for _ in range(1500)] + [None, "", "a@b.c.@d.e.f@g.h"]
    assert found(spark, texts) == [plain(t) for t in texts]


def test_accounts_and_numbers_need_checks_and_words(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00 BIC", "AT611904300234573201 ok", "DE89370400440532013001", "XDE89370400440532013000",
             "my SSN: 123-45-6789.", "part 123-45-6789"]
    assert found(spark, texts, ("iban", "ssn")) == [[("iban", 5, 32)], [("iban", 0, 20)], [], [], [("ssn", 8, 19)], []]
    scores = [r.personal_data[0].score for r in find_personal_data(spark.createDataFrame(
        [("mail a@b.c",), ("x a@b.c",), ("IP 1.2.3.4",), ("v 1.2.3.4",)], "text string")).coalesce(1).collect()]
    assert scores == [1.0, 0.9, 0.9, 0.5]


def test_very_long_texts_take_time_in_proportion(spark):
    size = 1_000_000
    texts = ["a" * size, "1" * size, "+1" + " " * size, "a@" + "b" * size, "a@b" + ".c" * (size // 2), "1." * (size // 2), "é 1.2.3.4 " * 20_000,
             "1 " * (size // 2), "+" * size, "a@" * (size // 2)]
    began = time.time()
    spans = found(spark, texts)
    assert time.time() - began < 60
    assert [len(s) for s in spans] == [0, 0, 0, 0, 1, size // 8, 20_000, 0, 0, 0]
    assert spans[4] == [("email", 0, len(texts[4]))] and spans[6][-1] == ("ip", 199_992, 199_999)


def test_documents_and_other_columns(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    texts = dict(duckdb.sql(f"select doc_id, text from '{folder}/documents.parquet'").fetchall())
    for row in document_personal_data(spark, folder).collect():
        spans = plain(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in BASE_KINDS]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans.startswith(listed)
    odd = spark.createDataFrame([(1, "a@b.c", "x")], "start long, text string, personal_data string")
    assert find_personal_data(odd).first().start == 1
    assert find_personal_data(odd.limit(0)).count() == 0
