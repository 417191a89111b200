"""Scans for personal data, licence notices and secrets."""

import random

from pyspark.sql import functions as F

from feedstream.llm.licenses import HEADERS, NOTICES, TEXTS, licence_notices
from feedstream.llm.personal_data import personal_data, personal_data_report
from feedstream.llm.secrets import secret_findings
from tests.llm import brute


def test_personal_data_matches_plain_search(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = personal_data_report(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = brute.personal_data(texts[r.doc_id])
        assert r.base_sha256 == brute.digest(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in spans)
                                                            for kind in ("email", "ip", "card", "phone")]


def test_personal_data_in_odd_texts(spark):
    # Made-up addresses and numbers, run together and broken off in every way.
    random.seed(5)
    parts = ["a@b.c", "a@b", "x_d@e.f-g.h", "1.2.3.4", "300.1.1.1", "0001.2.3.004", "4111 1111-1111 1111", "4111111111111112",
             "+1 (22) 333-4444", "+1", "++49 30 1234567", "😀", "é", ".", "@", " ", " ", "\n", "-", "7", "%a"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "a" * 6_000, "1" * 6_000, "a@b" + ".c" * 20_000, "1 " * 20_000, "+" + "(" * 6_000]
    rows = personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "spans int, text string")).collect()
    kinds = ["email", "ip", "card", "phone"]
    assert len(rows) == len(texts)
    for r in rows:
        assert [(kinds[k], a, b) for k, a, b in r.base_spans] == brute.personal_data(r.text), (r.text or "")[:200]


def test_context_finds_unseen_identifiers(spark):
    # Made-up numbers: most callers leave an international one, a few a local one without its sign.
    rows = [(i, f"Entry {i}x. You can call me at +1 (555) 010-{1000 + i} today") for i in range(60)]
    rows += [(100, "Well, call me at 555-0199 tonight"), (101, "We sold 555-0199 boxes")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    (span,) = found[100].spans
    assert found[100].text[span.start:span.end] == "555-0199" and span.kind == 3 and not found[100].base_spans
    assert found[101].spans == [] and len(found[5].spans) == 1


def test_labels_and_long_chains_of_contexts(spark):
    # Made-up numbers. Each branch is trusted only once the numbers it shares with the last one are known.
    rows = [(i, f"Phone: +1 (555) 010-{1000 + i}\nFax: +1 (555) 020-{1000 + i}") for i in range(60)]
    rows += [(100, "Phone: 555-0199"), (101, "Jo Doe, phone: 555-0198 Fax: 555-0197")]
    for branch in range(7):
        numbers = [f"+1 (555) {branch}30-{1000 + i}" for i in range(76)]
        numbers += [f"{branch + step}77-{2000 + i}" for step in (0, 1) for i in range(12)]
        rows += [(1000 * (branch + 1) + i, f"ask branch{'abcdefg'[branch]} {number}") for i, number in enumerate(numbers)]
    rows += [(9000 + i, f"ask brancha +1 (555) 990-{1000 + i}") for i in range(60)]
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.spans]
             for r in personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[100] == ["555-0199"] and found[101] == ["555-0198", "555-0197"]
    assert found[7099] == ["777-2011"]


def test_notices_are_found_and_clean_texts_are_not(spark, sf001):
    filler = "lorem ipsum dolor sit amet consetetur " * 40
    rows = [(i, f"{filler[:i * 37]}\n{text.upper()}\n{filler}") for i, text in enumerate(NOTICES.values())]
    cut = NOTICES["MIT-permission"].replace("free of charge", "gratis")
    rows += [(100, filler + cut), (101, "licensed permission to the released license"), (102, None), (103, "")]
    found = licence_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found if r.containment == 1} == set(enumerate(NOTICES))
    assert {r.licence for r in found if r.doc_id == 100} <= {"MIT-permission"}
    assert not [r for r in found if r.doc_id > 100]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id for r in licence_notices(docs).where("licence = 'GPL-3.0'").collect()}
    assert got == {r.doc_id for r in docs.where(F.col("text").contains(NOTICES["GPL-3.0"])).collect()} != set()


def test_versions_headers_and_full_texts_of_licences(spark):
    text = lambda name: (TEXTS / f"{name}.txt").read_text()
    rows = [("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
            ("GPL-3.0", "x = 1\n# " + HEADERS["GPL-3.0"]), ("GPL-2.0", HEADERS["GPL-2.0"]), ("AGPL-3.0", HEADERS["AGPL-3.0"]),
            ("LGPL-2.1", text("LGPL-2.1")), ("GPL-3.0", text("GPL-3.0")), ("GPL-2.0", text("GPL-2.0")),
            ("AGPL-3.0", text("AGPL-3.0")), ("Unlicense", text("Unlicense")), ("MIT", "Copyright me\n" + text("MIT"))]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id int, text string")
    found = {(r.doc_id, r.licence) for r in licence_notices(docs).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(rows)}


def test_forest_tells_secrets_from_numbers(spark):
    # Made-up keys; the last ones stand without a telling name, as the forest has to judge them.
    random.seed(1)
    key = lambda n: "".join(random.choices("0123456789abcdef", k=n))
    number = lambda: "".join(random.choices("0123456789", k=18))
    rows = [(i, f'set token = "{key(36)}" here', "a") for i in range(80)] + [(i, f"order {number()} came", "b") for i in range(80)]
    rows += [(1000 + i, f"set {key(36)}f here", "a") for i in range(20)] + [(2000 + i, f"order {number()}", None) for i in range(20)]
    rows += [(3000, None, None), (3001, "", "a")]
    found = {r.doc_id: r for r in secret_findings(spark.createDataFrame(rows, "doc_id int, text string, source string"))
             .where("doc_id >= 1000").collect()}
    assert len(found) == 40 and all(r.secret == (r.doc_id < 2000) for r in found.values())
    assert secret_findings(spark.createDataFrame([], "doc_id int, text string, source string")).count() == 0


def test_assigned_values_of_any_form_are_judged(spark):
    # Made-up passwords and keys.
    random.seed(3)
    key = lambda: "".join(random.choices("0123456789abcdef", k=36))
    number = lambda: "".join(random.choices("0123456789", k=18))
    rows = [(i, f'set password = "{key()}" here', "a") for i in range(80)] + [(i, f"order {number()} came", "b") for i in range(80)]
    values = ["hunter2", "tr0ub4dor & 3!", "correct-horse", "Zebra!Umbrella"]
    rows += [(1000 + i, f'my_own_database_password = "{value}"', "a") for i, value in enumerate(values)]
    rows += [(1004, "PASSWORD: x#9;y, then", "a"), (1005, "password = ''", "a"), (1006, "the password was lost", "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r.doc_id: r for r in secret_findings(docs).where("doc_id >= 1000").collect()}
    assert {i: r.value for i, r in found.items()} == dict(enumerate([*values, "x#9;y"], 1000))
    assert all(r.secret and rows[160 + i - 1000][1][r.start:r.end] == r.value for i, r in found.items())
