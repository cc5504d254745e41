from powertrail.llm.line_templates import without_template_lines

DOCS = "doc_id bigint, text string, content string"


def kept(spark, docs, min_texts=5):
    got = without_template_lines(spark.createDataFrame([(*d, "own") for d in docs], DOCS), min_texts).collect()
    assert len(got) == len(docs)
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got}


def test_recurring_templates_go_whatever_their_fields_hold(spark):
    # Made-up log lines and prose.
    docs = [(i, f"own words of text {chr(97 + i) * 3}\nuser u{i} logged in from host {chr(97 + i)}x\nshort line") for i in range(8)]
    got = kept(spark, docs)
    assert all(got[i] == (3, 2, f"own words of text {chr(97 + i) * 3}") for i in range(8))


def test_content_that_only_looks_alike_stays(spark):
    # Made-up prose, table rows and code, each with something of its own, and brackets and keywords that recur word for word.
    nouns = ["Rome", "Oslo", "Bern", "Kiel", "Nice", "Graz", "Bonn", "Lima", "Cork", "Pisa", "Riga", "Bari"]
    own = [f"I went to {x}\n{i} {i + 1} {i + 2}\n    return x{i}\n}}\n        {x.lower()} = {x[::-1]}\n    {x}_size = len({x})\n{i} | {i * 7} | {i} | {x} y\nend"
           for i, x in enumerate(nouns)]
    docs = [(i, f"{text}\nAll rights reserved.\n  job {i} done after {i * 3} seconds on host {nouns[i]}") for i, text in enumerate(own)]
    assert kept(spark, docs, 10) == {i: (10, 2, text) for i, text in enumerate(own)}


def test_short_lines_recur_too(spark):
    # Made-up texts.
    docs = [(i, f"{chr(97 + i) * 3} alone\n\nAll rights reserved.\nEnd") for i in range(8)]
    assert kept(spark, docs) == {i: (4, 1, f"{chr(97 + i) * 3} alone\n\nEnd") for i in range(8)}


def test_templates_of_one_leaf_do_not_hide_each_other(spark):
    # Made-up lines: three fixed ones with the same beginning, and more lines than are tried at once before a group of similar ones.
    fixed = [f"see also the {' '.join('xyz'[(i + k) % 3] * 3 for k in range(7))}" for i in range(3)]
    docs = [(i, f"{chr(97 + i // 3)}{chr(97 + i % 3)} alone\n{fixed[i % 3]}") for i in range(36)]
    assert all(n == 1 for _, n, _ in kept(spark, docs, 10).values())

    letters = "abcdefghijklmnopqrst"
    single = [f"at the end {' '.join(c + x for x in 'abcdefg')}" for c in letters]
    similar = [f"at the end one two three four five six {c}" for c in letters[:6]]
    docs = [(2 * i + k, f"{x}\n{c * (k + 5)}") for i, (c, x) in enumerate(zip(letters, single, strict=True)) for k in range(2)]
    docs += [(100 + i, x) for i, x in enumerate(similar)]
    assert {i for i, (_, n, _) in kept(spark, docs).items() if n} == set(range(100, 106))


def test_copies_of_one_text_count_once(spark):
    docs = [(i, "one line that is only copied\n\nanother line that is copied too") for i in range(9)]
    assert all(got == (3, 0, docs[0][1]) for got in kept(spark, docs).values())


def test_odd_texts(spark):
    docs = [(1, None), (2, ""), (3, "\n\n"), (4, "word " * 50000)]
    assert kept(spark, docs) == {1: (0, 0, None), 2: (1, 0, ""), 3: (3, 0, "\n\n"), 4: (1, 0, "word " * 50000)}
    assert without_template_lines(spark.createDataFrame([], DOCS)).count() == 0
