"""Text-preparation operators against brute force, exact round trips and held-out accuracy on rows made up for the tests."""

import gzip
import hashlib
import random
import re
import time

import pandas as pd
import pytest

from earshot.llm import archives, decontamination, fingerprints, jaccard_join, language, packing, personal_data, quality, toxicity, url_filter

DOCS = "doc_id long, text string, doc string, n long, hash string"


def docs_frame(spark, texts):
    """Documents with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(k, t, "x", k, None) for k, t in enumerate(texts)], DOCS)


def copies(seed=1):
    """Made-up texts: bases with edited copies, exact copies, short, empty and missing ones."""
    pick = random.Random(seed)
    texts = [None, "", "  ", "one two", "One  TWO", "one", "a b c d", "a b c d"]
    for _ in range(12):
        base = [f"w{pick.randrange(4000)}" for _ in range(pick.choice([8, 40, 150]))]
        for _ in range(pick.randrange(1, 9)):
            words = list(base)
            for _ in range(pick.randrange(0, 1 + len(base) // 12)):
                words[pick.randrange(len(words))] = f"w{pick.randrange(4000)}"
            texts.append(" ".join(words))
    return texts


def brute_force_classes(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return {k: (len(s), label[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_classes_equal_brute_force(spark, width, percent):
    texts = copies(width)
    found = jaccard_join.similar_classes(docs_frame(spark, texts), width, percent).collect()
    assert {r.doc: (r.n, r.component) for r in found} == brute_force_classes(texts, width, percent)


def test_document_0_meets_its_near_copy_in_another_batch(spark):
    words = [f"w{k}" for k in range(150)]
    docs = docs_frame(spark, [" ".join(words), " ".join([*words[:70], "other", *words[71:]]), "nothing like it at all"])
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, 1)
    try:
        found = jaccard_join.similar_classes(docs, 4, 85).collect()
    finally:
        spark.conf.set(size, usual)
    assert {r.doc: r.component for r in found} == {0: 0, 1: 0, 2: 2}


def test_operators_take_empty_tables(spark):
    none = docs_frame(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert jaccard_join.similar_classes(none).count() == 0
    assert decontamination.contaminated(none, items).count() == 0
    assert packing.packed(none).count() == 0
    assert fingerprints.edit_fingerprints(none).count() == 0
    assert personal_data.personal_spans(none).count() == 0


def test_archives_urls_and_models_take_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(none, str(tmp_path / "none"))
    assert archives.merged_index(archives.read_archives(spark, str(tmp_path / "none"))).count() == 0
    assert url_filter.judged_urls(none, {"org/": "allow"}).count() == 0
    unlabelled = pd.DataFrame({"text": pd.Series([], dtype=object), "label": pd.Series([], dtype=float)})
    row = docs_frame(spark, ["some words"]).select(
        toxicity.toxicity_score(toxicity.fit_toxicity(unlabelled), "text").alias("t"),
        quality.quality_score(quality.fit_quality(unlabelled), "text").alias("q"),
        language.language(language.LanguageModel(unlabelled), "text").alias("l")).first()
    assert row.t == 0.5 and 0 <= row.q <= 1 and row.l["lang"] == "und"


def test_rows_without_an_id_and_repeated_rows_are_kept(spark):
    # Made-up personal data.
    rows = [(None, "mail a.b@x.example.org"), (None, None), (4, "same words here"), (4, "same words here")]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, _key int, _spans string")
    clean = sorted((r.text or "", r._key, r._spans) for r in personal_data.sanitised(docs).collect())
    assert clean == [("", 1, "x"), ("mail [email]", 1, "x"), ("same words here", 1, "x"), ("same words here", 1, "x")]
    assert jaccard_join.similar_classes(docs).count() == packing.packed(docs).count() == fingerprints.edit_fingerprints(docs).count() == 4


def test_reordered_passages_are_found(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    halves = "so: IOTA kappa, lambda mu zeta eta theta -- well, alpha beta gamma delta epsilon."
    texts = [item, halves, "alpha beta gamma delta only", None, "", "nothing of it " * 50, item + " " + item]
    items = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id long, text string")
    found = decontamination.contaminated(docs_frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, round(r.covered, 2)) for r in found} == {(0, 7, 1.0), (1, 7, 0.75), (6, 7, 1.0)}


def test_packing_places_every_token_once(spark):
    pick = random.Random(3)
    texts = [None, ""] + ["x" * pick.randrange(1, 300) for _ in range(300)]
    rows = packing.packed(docs_frame(spark, texts), capacities=(32, 64, 128)).toPandas()
    assert rows.groupby("doc_id").tokens.sum().to_dict() == {k: len(t or "") + 1 for k, t in enumerate(texts)}
    for _, one in rows.sort_values("position").groupby("bin"):
        assert one.position.tolist() == (one.tokens.cumsum() - one.tokens).tolist()
        assert one.bin_length.iloc[0] == min(c for c in (32, 64, 128) if c >= one.tokens.sum())
    assert rows.tokens.sum() > 0.95 * rows.drop_duplicates("bin").bin_length.sum()


def test_fingerprints_of_edited_texts(spark):
    texts = ["Some words here. " * 9 + "\nsecond line with other words", None, "é" * 7, "short", "short"]
    rows = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs_frame(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for k, text in enumerate(plain):
        cut, after = len(text) // 4, plain[(k + 1) % len(plain)]
        edited = text[:len(text) - cut] + after[:cut]
        assert rows[k].n_chars == len(text)
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].edited_fingerprint == fingerprints.fingerprint(edited)
    assert rows[3].near_next == 1.0 and rows[3].fingerprint == rows[4].fingerprint
    assert rows[0].near_edited > rows[0].near_next


def test_changed_paragraphs_are_located():
    lines = [f"line number {k} with a few words" for k in range(40)]
    edited = lines[:17] + ["something else"] + lines[18:]
    assert fingerprints.changed_paragraphs(fingerprints.fingerprint("\n".join(lines)), fingerprints.fingerprint("\n".join(edited))) == [17]


def test_identifiers():
    # Made-up personal data.
    text = "mail a.b@x.example.org, host 10.0.300.1 and 10.0.0.255, card 4111 1111 1111 1111, call +49 (30) 1234567."
    found = [(k, text[a:b]) for k, a, b in personal_data.identifiers(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+49 (30) 1234567")]


def test_identifiers_are_the_leftmost_matches_of_their_patterns():
    # Made-up strings of the characters that identifiers consist of.
    pick = random.Random(8)
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(3000):
        text = "".join(pick.choice("ab1.@_-. 2") for _ in range(pick.randrange(40)))
        found = personal_data.identifiers(text)
        assert [(a, b) for k, a, b in found if k == "email"] == [m.span() for m in re.finditer(email, text)]
        parts = [m for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(a, b) for k, a, b in found if k == "ip"] == [m.span() for m in parts]


@pytest.mark.parametrize("text", ["7" * 2_000_000, "a" * 2_000_000 + " @", "1.2." * 500_000, "a@b.co " * 20_000, " @b.co" * 300_000])
def test_long_texts_take_time_in_proportion(text):
    start = time.monotonic()
    list(personal_data._neighbours(text, personal_data.identifiers(text)))
    assert time.monotonic() - start < 30


def test_disclosing_terms_are_replaced(spark):
    # Made-up personal data: one address always stands near the same rare name.
    pick = random.Random(5)
    texts = [" ".join(f"w{'abcdefghij'[pick.randrange(10)]}{'klmnopqrst'[pick.randrange(10)]}" for _ in range(30)) for _ in range(60)]
    for k in range(5):
        texts[k] += f" Zebulon {texts[k + 9][:20]} zeb@x.example.org"
    texts += [None, ""]
    docs = docs_frame(spark, texts)
    result = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert all("Zebulon" not in result[k] and "[email]" in result[k] for k in range(5))
    assert all(result[k] == texts[k] for k in range(5, len(texts)))


def test_disclosing_terms_are_replaced_in_all_texts(spark):
    # Made-up personal data: the name also stands far from the address, and in a text without it.
    pick = random.Random(6)
    fill = [" ".join(f"w{'abcdefghij'[pick.randrange(10)]}{'klmnopqrst'[pick.randrange(10)]}" for _ in range(60)) for _ in range(60)]
    texts = [f"{t} Zebulon {t[:20]} zeb@x.example.org" for t in fill[:8]] + fill[8:]
    texts[0] = f"Zebulon {texts[0]}"
    texts[20] = f"é {fill[20]} ZEBULON’s {fill[21]}"
    result = {r.doc_id: r.text for r in personal_data.sanitised(docs_frame(spark, texts)).collect()}
    assert not [k for k in result if "zebulon" in result[k].lower()]
    assert re.fullmatch(rf"é {fill[20]} \[(\.\.\.|term)\]’s {fill[21]}", result[20])
    assert all(result[k] == texts[k] for k in range(8, 60) if k != 20)


def filler(pick, count):
    """Made-up words, about the same number of times each."""
    return " ".join(f"w{'abcdefghij'[pick.randrange(10)]}{'klmnopqrst'[pick.randrange(10)]}" for _ in range(count))


def test_ordinary_words_near_an_address_stay(spark):
    # Made-up personal data: a shared address follows an ordinary word, which clean texts use as well.
    pick = random.Random(8)
    texts = [f"{filler(pick, 40)} office desk@x.example.org {filler(pick, 9)}" for _ in range(30)]
    texts += [f"{filler(pick, 20)} office {filler(pick, 20)}" for _ in range(199)]
    result = {r.doc_id: r.text for r in personal_data.sanitised(docs_frame(spark, texts)).collect()}
    assert all(result[k] == texts[k] for k in range(30, len(texts)))
    assert all("office [email]" in result[k] for k in range(30))


def test_short_names_are_replaced_and_near_copies_count_once(spark):
    # Made-up personal data: a name of two letters in different texts; and one notice in many near copies.
    pick = random.Random(9)
    texts = [f"{filler(pick, 40)} Li li@x.example.org {filler(pick, 9)}" for _ in range(6)]
    notice = filler(pick, 60).split()
    for _ in range(40):
        changed = list(notice)
        changed[pick.randrange(60)] = filler(pick, 1)
        texts.append(" ".join(changed) + " questions answered hotline@x.example.org")
    texts += [filler(pick, 60) for _ in range(40)]
    result = {r.doc_id: r.text for r in personal_data.sanitised(docs_frame(spark, texts)).collect()}
    assert not any(" Li " in result[k] for k in range(6))
    assert all(result[k].endswith(" questions answered [email]") for k in range(6, 46))
    assert all(result[k] == texts[k] for k in range(46, len(texts)))


@pytest.mark.parametrize("size", [50, 300_000])
def test_scores_do_not_depend_on_the_texts_beside(size):
    # Made-up words in two made-up languages.
    pick = random.Random(10)
    text = " ".join(pick.choice(["le chat noir", "the black cat", "und der hund"]) for _ in range(size))
    alone = pd.Series([text])
    beside = pd.Series(["long " * 209_000, text, "other words"])
    slots, owner = toxicity.slots(beside)
    assert sorted(slots[owner == 1]) == sorted(toxicity.slots(alone)[0])
    model = language.LanguageModel(pd.DataFrame({"text": ["le chat noir " * 200, "the black cat " * 200], "label": ["a", "b"]}))
    assert model.shares(beside)[1] == pytest.approx(model.shares(alone)[0], rel=1e-5)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(1, "http://b.example.org/x", long), (2, "http://a.example.org/", long), (3, None, None), (4, "http://a.example.org/", "tiny"),
             (5, "http://a.example.org/", "tiny")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(table, str(tmp_path / "w"))
    rows = archives.merged_index(archives.read_archives(spark, str(tmp_path / "w"))).collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted((archives.url_key(u), i) for i, u, _ in pages)
    for r in rows:
        html = (dict((i, h) for i, _, h in pages)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha256(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id == 2 else ("response", None))
    for file in (tmp_path / "w").glob("*.gz"):
        assert all(h["warc-type"] for _, h, _ in archives.records(gzip.decompress(file.read_bytes())))


def test_loser_tree_merges():
    pick = random.Random(2)
    for runs in (0, 1, 2, 3, 7, 16):
        lists = [sorted((pick.randrange(50),) for _ in range(pick.randrange(12))) for _ in range(runs)]
        assert list(archives.LoserTree(lists)) == sorted(x for one in lists for x in one)


def test_url_verdicts(spark):
    pages = [(1, "HTTP://Www.Green.example.org/a?b", "green tree green tree"), (2, None, None), (3, "no scheme", ""),
             (4, "https://x.example.net/casinogreen", "green casino"), (5, "http://evil.example.org/no/1", "tree")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in url_filter.judged_urls(table, {"org/": "allow", "example.org/no/": "block"}).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("www.green.example.org", "/a", "org/", "allow")
    assert (rows[2].host, rows[2].path, rows[2].rule) == (rows[3].host, rows[3].path, rows[3].rule) == ("", "", None)
    assert (rows[5].rule, rows[5].verdict) == ("example.org/no/", "block")
    assert url_filter.Segmenter({"green": 5, "tree": 5, "casino": 2}).split("greentreecasino") == ["green", "tree", "casino"]


def test_rare_words_of_hosts_count_in_large_tables(spark):
    pages = [(k, f"http://zorblatgreen.example.org/no/{k}") for k in range(30)]
    pages += [(30, "http://zorblatquimpel.example.net/"), (31, "http://unheard.example.net/")]
    table = spark.createDataFrame(pages, "page_id long, url string").repartition(8).selectExpr(
        "*", "if(page_id = 30, 'zorblat quimpel', repeat('green tree ', 40000)) as html")
    rows = {r.page_id: r for r in url_filter.judged_urls(table, {"org/": "allow", "example.org/no/": "block"}).collect()}
    assert rows[30].block_score > rows[31].block_score


def made_up(words, count, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choice(words) for _ in range(pick.randrange(20, 60))) for _ in range(count)]


def test_languages_of_switching_text(spark):
    one, two = ["these", "thing", "other", "wither", "north"], ["queso", "cosas", "rojas", "manos", "pesos"]
    sample = pd.DataFrame({"text": made_up(one, 60, 1) + made_up(two, 60, 2), "label": ["en"] * 60 + ["es"] * 60})
    model = language.LanguageModel(sample)
    texts = [*made_up(one, 3, 3), *made_up(two, 3, 4), None, "12 34 !", "these thing " * 3 + "queso cosas " * 20]
    found = docs_frame(spark, texts).select("doc_id", language.language(model, "text").alias("f")).orderBy("doc_id").collect()
    assert [r.f["lang"] for r in found] == ["en"] * 3 + ["es"] * 3 + ["und", "und", "es"]
    assert all(0 <= r.f["score"] <= 1 for r in found)


def test_toxicity_and_quality_learn(spark):
    plain = [f"w{a}{b}" for a in "abcdefgh" for b in "ijklmnop"]
    clean, rude = made_up(plain, 200, 5), [t + " nasty " + t for t in made_up(plain, 80, 6)]
    sample = pd.DataFrame({"text": clean[:150] + rude[:60], "label": [0] * 150 + [1] * 60})
    toxic = toxicity.fit_toxicity(sample)
    loud = [t.upper().replace(" ", "!! ") for t in clean]
    good = quality.fit_quality(pd.DataFrame({"text": clean[:150] + loud[:150], "label": [1] * 150 + [0] * 150}))
    texts = [clean[190], rude[70], loud[190], None, ""]
    rows = docs_frame(spark, texts).select("doc_id", toxicity.toxicity_score(toxic, "text").alias("t"),
                                           quality.quality_score(good, "text").alias("q")).orderBy("doc_id").collect()
    assert rows[0].t < 0.5 < rows[1].t and rows[2].q < 0.5 < rows[0].q
    assert rows[3].t == rows[4].t and rows[3].q == rows[4].q
