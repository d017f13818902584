"""Recurring lines and licence notices."""

from __future__ import annotations

import random
import re

from gridlens.llm import licenses, lines
from gridlens.llm.license_templates import TEMPLATES
from tests.llm import plain

BANNER = "Sign up for our weekly letter to get all of the latest offers and news"


def sentence(i):
    return " ".join(f"w{chr(97 + (i * 7 + k * k) % 26)}{chr(97 + (i + k) % 26)}{chr(97 + i // 26)}" for k in range(12))


def test_recurring_lines_stay_in_the_first_document_only(spark):
    names = ["Ann", "Bob", "Cid", "Dee", "Eve", "Fay", "Gus", "Hal", "Ida", "Jon", "Kim", "Lea"]
    rows = [(i, f"{sentence(i)}\n{BANNER}\nPage {i} of 12 in this long list of pages\nposted to the main board by {n} on monday morning") for i, n in enumerate(names)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_dropped string").repartition(3)
    out = lines.drop_recurring_lines(docs)
    assert out.columns == ["doc_id", "text", "n_dropped"]
    got = {r.doc_id: r for r in out.collect()}
    assert (got[0].text, got[0].n_dropped) == (rows[0][1], 0)
    assert all((got[i].text, got[i].n_dropped) == (sentence(i), 3) for i in range(1, 12))


def test_short_lines_and_broken_passages_recur(spark):
    passage = [" ".join(sentence(40 + k).split()[:n]) for k, n in enumerate((12, 11, 12, 12, 8))]
    rows = [(i, f"{sentence(i)}\nRead on\n{sentence(i + 100)}") for i in range(12)]
    rows += [(20 + i, "\n".join([sentence(20 + i), *passage[:2], "", *passage[2:]])) for i in range(2)]
    rows += [(30, "\n".join([sentence(30), *passage[:2], sentence(130)]))]
    rows += [(40 + i, "\n".join([sentence(140 + i), " ".join(map(sentence, range(60, 65))), "written by us"])) for i in range(2)]
    got = {r.doc_id: r for r in lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_dropped for i in range(12)] == [0] + [1] * 11
    assert got[5].text == f"{sentence(5)}\n{sentence(105)}"
    assert (got[20].n_dropped, got[21].n_dropped, got[21].text) == (0, 5, sentence(21) + "\n")
    assert (got[30].n_dropped, got[40].n_dropped, got[41].text) == (0, 0, sentence(141))


def test_a_leaf_has_several_templates(spark):
    def posted(name, day):
        return f"posted to the main board by {name} on {day} morning after the weekly meeting of all members of the club in the old town hall"

    def sold(name):
        return f"posted to the wide world with {name} as sender since nobody else would sign such letters during those long cold winters up north again today"

    assert len(posted("Ann", "monday").split()) == len(sold("Ann").split())
    names = ["Ann", "Bob", "Cid", "Dee", "Eve"]
    rows = [(i, f"{sentence(i)}\n{posted(n, d)}") for i, (n, d) in enumerate(zip(names, ["monday", "tuesday", "friday", "sunday", "monday"]))]
    rows += [(10 + i, f"{sentence(10 + i)}\n{sold(n)}") for i, n in enumerate(names)]
    rows += [(20 + i, "posted to the " + " ".join((sentence(50 + i) + " " + sentence(80 + i)).split()[:22])) for i in range(20)]
    got = {r.doc_id: r.n_dropped for r in lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: int(i in (1, 2, 3, 4, 11, 12, 13, 14)) for i in got}


def test_copies_and_odd_rows_stay_whole(spark):
    docs = spark.createDataFrame(plain.ODD_TEXTS + [(50 + i, sentence(3) + "\n" + sentence(4)) for i in range(30)], "doc_id long, text string")
    out = lines.drop_recurring_lines(docs.where("doc_id is null or doc_id != 8"))
    assert all(r.n_dropped == 0 for r in out.collect())
    assert out.count() == docs.count() - 1
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0


def test_lines_are_parted_without_repeating_work_on_the_whole_text(spark):
    text = "On 12 May 2020 we met\n---\n\n7 a  b \nend"
    found = lines._lines(spark.createDataFrame([(1, text), (2, "12"), (3, "")], "doc_id long, text string"))
    rows = sorted(found.collect(), key=lambda r: r.nth)
    assert [(r.doc_id, r.at, r.nth, r.line, r.n) for r in rows] == [(1, 0, 0, "On 12 May 2020 we met", 6), (1, 3, 1, "7 a  b ", 5), (1, 4, 2, "end", 1)]
    above, below = found._jdf.queryExecution().optimizedPlan().toString().split("Generate ")
    assert "xxhash64(text" in below and "xxhash64(text" not in above
    assert "split(text" not in below.split("\n", 1)[1]


def test_notices_are_found_anywhere(spark):
    mit, apache = TEMPLATES["MIT"][0], TEMPLATES["Apache-2.0"][0]
    header = "\n".join(" * " + " ".join(apache.split()[i : i + 9]) for i in range(0, len(apache.split()), 9))
    rows = [
        (1, "Some text.\n  released under the mit license!\nMore text."),
        (2, "This work is licensed under the GNU General Public License, version 2."),
        (3, "Licensed under\nthe Apache License,\nVersion 2.0."),
        (4, "The license of this car was not released under any law."),
        (1, "All rights reserved."),
        (20, f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{mit}"),
        (21, f"/*\n{header}\n */\nint main() {{ return 0; }}\n"),
        (22, "This file is released under the MIT License. See the file for more."),
        (23, TEMPLATES["BSD-2-Clause"][0]),
        (24, f"{TEMPLATES['BSD-3-Clause'][0]}\n{mit}\n{mit}"),
        (25, " ".join(mit.split()[: len(mit.split()) // 2])),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows + plain.ODD_TEXTS], "doc_id long, text string, license int")
    got = sorted((r.doc_id, r.first_word, r.license) for r in licenses.license_notices(docs).collect())
    assert [(i, name) for i, _, name in got] == [
        (1, "all rights reserved"), (1, "MIT"), (2, "GPL-2.0"), (3, "Apache-2.0"), (20, "MIT"), (21, "Apache-2.0"),
        (22, "MIT"), (23, "BSD-2-Clause"), (24, "BSD-3-Clause"), (24, "MIT"), (24, "MIT"),
    ]
    assert licenses.license_notices(docs.limit(0)).collect() == []


def plain_notices(text, templates, threshold):
    """Compare every stretch with every template."""

    def pairs(text):
        w = re.findall("[a-z0-9]+", text.lower())
        return list(zip(w, w[1:]))

    def best(found):
        return [a for a in found if not any(a[3] <= b[3] + b[4] and b[3] <= a[3] + a[4] and rank(b) > rank(a) for b in found)]

    def rank(x):
        return x[0], x[1], -x[3], -x[2]

    own, kept = pairs(text), []
    for number, (_, template) in enumerate(templates):
        t, found = pairs(template), []
        for i in range(len(own)):
            stretch = set(own[i : i + len(t)])
            common = len(stretch & set(t))
            dice = 2 * common / (len(stretch) + len(set(t)))
            if own[i] in t and dice >= threshold:
                found.append((common, dice, number, i, min(len(t), len(own) - i)))
        # Stretches of one template overlap if they start within its length.
        kept += [a for a in found if not any(abs(a[3] - b[3]) <= len(t) and rank(b) > rank(a) for b in found)]
    return sorted((i, n + 1, templates[number][0], dice) for _, dice, number, i, n in best(kept))


def test_notices_equal_a_plain_search(spark):
    rng = random.Random(8)
    templates = {name: tuple(" ".join(rng.choices("abcdefgh", k=n)) for n in sizes) for name, sizes in {"x": (3, 12), "y": (7,), "z": (25,)}.items()}
    flat = [(name, t) for name, texts in templates.items() for t in texts]
    rows = []
    for i in range(150):
        parts = [rng.choice(flat)[1].split() if rng.random() < 0.5 else rng.choices("abcdefghij", k=9) for _ in range(rng.randint(0, 8))]
        rows.append((i, ", ".join(w for part in parts for w in part if rng.random() < 0.95)))
    got = {}
    for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), templates, 0.7).collect():
        got.setdefault(r.doc_id, []).append((r.first_word, r.n_words, r.license, r.dice))
    assert len(got) > 50
    for i, text in rows:
        assert sorted(got.get(i, [])) == plain_notices(text, flat, 0.7)
