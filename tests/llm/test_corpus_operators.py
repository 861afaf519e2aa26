"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.decontaminate import find_contamination
from tidewater.llm.html_extract import best_path, extract_text, read_page, text_at
from tidewater.llm.jaccard import duplicate_groups
from tidewater.llm.line_windows import dedup_lines
from tidewater.llm.mixture import balanced_rates, mix_sources
from tidewater.llm.quality_rules import judge_quality
from tidewater.llm.repeats import dedup_strings, repeated_strings
from tidewater.llm.unit_dedup import dedup_units
from tidewater.llm.url_filter import filter_urls
from tidewater.llm.weak_labels import score_quality, train_quality_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def made_up(seed, n, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choice(vocabulary) for _ in range(words)) for _ in range(n)]


def test_strings_that_start_earlier_are_cut_exactly(spark):
    rng, pieces = random.Random(4), ["".join(random.Random(i).choices("abcdé ", k=60 + 15 * i)) for i in range(12)]
    texts = ["".join(rng.choice(pieces) if rng.random() < 0.6 else "".join(rng.choices("abcdé ", k=rng.randint(1, 90))) for _ in range(6)) for _ in range(60)]
    texts += [None, "", "a" * 400, "ab" * 200, texts[3], texts[3] + "x"]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                covered[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        expected[i] = (len(data), sum(covered), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in dedup_strings(docs_of(spark, texts)).collect()}
    assert found == expected


def test_every_repeat_has_one_earliest_place(spark):
    passage = "x".join(made_up(1, 1))
    places = repeated_strings(docs_of(spark, ["one " + passage, passage + " two", "three " + passage + "!"]))
    rows = places.groupBy("repeat").agg(F.count("*").alias("n"), F.count_if("earliest").alias("first")).collect()
    assert rows and all(r.n >= 2 and r["first"] == 1 for r in rows)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, size, percent):
    rng, texts = random.Random(size), made_up(2, 30)
    for text in texts[:8] + texts[:1] * 50:  # one group is crowded
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [None, "", " \n", "two words", "TWO words", texts[0]]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_groups(docs_of(spark, texts), size, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(3, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 3 for i in range(3, 41)}, 100: 100, 101: 100}


def test_three_lines_are_cut_where_they_repeat(spark):
    texts = ["a\nb\nc\nd", "x\na\n\nb\nc\ny", "a\nb", None, "", "a\nb\nc\nd"]
    found = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(docs_of(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: ("x\n\ny", 3), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: ("", 4)}


def test_repeated_sentences_keep_the_first(spark):
    shared = "This made up sentence stands in two of the texts."
    rows = {r.doc_id: r for r in dedup_units(docs_of(spark, [f"First one here. {shared}", f"{shared.upper()} And more.", None, ""])).collect()}
    assert [rows[i].text for i in range(4)] == [f"First one here. {shared}", "And more.", "", ""]
    assert (rows[1].removed[0].start, rows[1].removed[0].end) == (0, len(shared) + 1)


def test_repeated_short_units_go_with_their_copy(spark):
    long = "This made up sentence stands in more than one text."
    other = "Here is another made up sentence for all of the copies."
    first = f"Hello there.\n\n{long} Yes. {other}\nThe end."
    texts = [first, first, f"{long} Quite new. {other}", "A first new line\nYes.\nA last new line", "Hello there.\nNothing else is old"]
    rows = {r.doc_id: r.text for r in dedup_units(docs_of(spark, texts)).collect()}
    assert rows == {0: first, 1: "", 2: "Quite new. ", 3: texts[3], 4: "Nothing else is old"}


def test_benchmark_questions_with_other_numbers_are_found(spark):
    item = "A train leaves the old station at 30 km per hour and another one at 45 km per hour so when do they meet"
    other = item.replace("30", "70").replace("45", "95")
    merged = item.replace("45", "30")  # two different values became one
    texts = [f"Intro words. {item}? The end.", f"{other}.", merged, "Nothing of that kind is in this text about trains and stations.", None, ""]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_changed for r in find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found == {(0, 5): 0, (1, 5): 2}


def test_short_questions_and_those_full_of_numbers_are_found(spark):
    items = ["What is the capital of Australia?", "What is 15 percent of 240 plus 30 percent of 80?", "What is 2 plus 3?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"Some made up words. {item} More of them." for item in items] + ["What is 4 plus 9?", "The capital is old."]
    found = {(r.doc_id, r.item_id): r.share for r in find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found == {(0, 0): 1.0, (1, 1): 1.0, (2, 2): 1.0}


def test_questions_with_other_names_are_found(spark):
    item = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have now?"
    texts = [item.replace("Tom", "Anna"), item.replace("Tom", "Anna", 1), f"Question: {item}"]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.share for r in find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found[0] == 1.0 and found[2] == 1.0


@pytest.mark.parametrize("limit", [64 << 20, 0])
def test_longest_url_rule_wins(spark, limit):
    rng = random.Random(9)
    hosts = [f"{a}.{b}.{c}" for a in ("m", "www", "x") for b in ("one", "two") for c in ("org", "com")]
    urls = [f"http://{rng.choice(hosts).upper()}{rng.choice(['', '/', '/a/', '/a/b', '/b'])}{rng.choice(['', '?q=/a', '#x'])}" for _ in range(200)]
    urls += [None, "", "no address", "http://"]
    rules = [("org", "/", "allow"), ("one.org", "/a", "block"), ("com", "", "block"), ("two.com", "/a/b", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("x.one.org",)], "host string")
    found = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, action string"), blocked, max_filter_bytes=limit)
    for row in found.collect():
        rest = (urls[row.page_id] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, a) for h, p, a in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, None, "block" if host == "x.one.org" else "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *best[1:])


def test_sources_reach_their_targets(spark):
    mixed = mix_sources(docs_of(spark, made_up(3, 400, 20) + [None, ""]))
    rows = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("copies").alias("c")).collect()
    assert len(rows) == 4 and all(abs(r.n - r.t) <= 25 and r.c <= 3 for r in rows)
    assert mixed.count() == 402 and mix_sources(docs_of(spark, ["a"]).limit(0)).count() == 0


def test_two_margins_are_balanced_together(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 50), ("b", "x", 80), ("b", "y", 120)], "s string, l string, size long")
    margins = {"s": spark.createDataFrame([("a", 200.0), ("b", 150.0)], "s string, target double"),
               "l": spark.createDataFrame([("x", 190.0), ("y", 160.0)], "l string, target double")}
    rates = balanced_rates(cells, margins)
    for name, targets in margins.items():
        sums = {r[0]: r.n for r in rates.groupBy(name).agg(F.sum(F.col("size") * F.col("rate")).alias("n")).collect()}
        assert sums == pytest.approx({r[0]: r.target for r in targets.collect()}, rel=1e-4)


def test_article_text_without_page_parts(spark):
    page = ('<html><body><header>Site</header><nav><a href="/">Home</a></nav><div class="post-{0}"><h1>T&eacute;st</h1><p>One<b>two</b> &lt; 3\n four'
            '<br>five</div><div id="comments"><p>Made up comment</div><footer>End</footer></body></html>')
    pages = spark.createDataFrame([(1, "http://a.b/1", page.format(1)), (2, None, page.format(2)), (3, "http://a.b/3", None), (4, "x", "")], "page_id long, url string, html string")
    text = "Tést Onetwo < 3 four five"
    assert {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()} == {1: (text, 25), 2: (text, 25), 3: ("", 0), 4: ("", 0)}


def test_whole_articles_in_unusual_containers(spark):
    body = "Made up words of an article. " * 20
    plain = f'<body><div class="post"><h1>Title</h1><p>The lead.</p><div class="body"><p>{body}</p></div></div></body>'
    wrapped = f'<body><form><nav>Menu</nav><div class="content no-sidebar"><h1>Title</h1><p>{body}</p><div class="ad">Buy</div></div></form></body>'
    odd = f'<body><div class="post"><p>A short note.</p></div><div class="story"><h1>Title</h1><p>{body}</p></div></body>'
    talk = f'<body><div class="post"><h1>Title</h1><p>A short text.</p></div><div id="comments"><p>{body}</p></div></body>'
    pages = spark.createDataFrame([(1, "http://a.b/1", plain), (2, "http://a.b/2", plain), (3, "http://a.b/3", odd), (4, "http://c.d/", wrapped), (5, "http://a.b/5", talk)],
                                  "page_id long, url string, html string")
    body = body.strip()
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        1: f"Title The lead. {body}", 2: f"Title The lead. {body}", 3: f"A short note. Title {body}", 4: f"Title {body}", 5: "Title A short text."}


@pytest.mark.parametrize("tag,text", [
    ("<p data-t=don't>", "It's one text."), ("<p title=\"a > b\" lang='x>y'>", "It's one text."), ("<p data-t=\"open>", "It's one text."),
    ("<p 'odd' \" x=1>", "It's one text."), ("<img alt = 'a>b'><p>", "It's one text.")])
def test_quotes_in_attributes_lose_no_text(tag, text):
    page = read_page(f"<body><article>{tag}It's one text.</p></article></body><p unfinished='tag")
    assert text_at(page, best_path(page)) == text


def test_deeply_nested_pages(spark):
    depth = 50_000
    page = "<div class=a>" * depth + "Made up text." + "</div>" * depth + "</b>" * depth
    assert extract_text(spark.createDataFrame([(1, "http://a.b/", page)], "page_id long, url string, html string")).first().text == "Made up text."


def test_quality_measures_and_rules(spark):
    good = made_up(5, 300)
    texts = [*good, " ".join(w + "$$$" for w in good[0].split()), "a b c " * 40, "short", None]
    rows = {r.doc_id: r for r in judge_quality(docs_of(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(300)) and not any(rows[i].kept for i in range(300, 304))
    assert rows[300].failed == ["symbols_per_word", "word_length"] and rows[300].n_symbols == 180 and rows[301].n_repeat_words == 120


def test_quality_counts_equal_direct_ones(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b", "é", "#", " ", " ", "\n", "\t", "\u00a0", "<"]) for _ in range(rng.randint(0, 200))) for _ in range(200)]
    rows = {r.doc_id: r for r in judge_quality(docs_of(spark, [*texts, None])).collect()}
    assert len(rows) == 201
    for i, text in enumerate([*texts, ""]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == expected
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_cutoffs_follow_their_group(spark):
    usual = made_up(9, 400)
    long_words = [re.sub(r"(\S+)", r"\1\1\1", text) for text in made_up(10, 400)]
    row = lambda i, text, lang: (i, text, lang, "web", len(text))
    docs = [row(i, t, "en") for i, t in enumerate(usual)] + [row(400 + i, t, "de") for i, t in enumerate(long_words)]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame([*docs, row(800, long_words[0], "en")], SCHEMA)).collect()}
    assert all(found[i].kept for i in range(800)) and found[800].failed == ["word_length"]
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_classifier_rejects_faults_it_has_labels_for(spark):
    rng, texts = random.Random(6), made_up(6, 300)
    toxic = set(range(0, 300, 6))
    texts = [t.replace(" ", rng.choice([" zzinsult ", " zzinsults, "]), 2) if i in toxic else t for i, t in enumerate(texts)]  # an invented insult
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(150)], "doc_id long, quality int, toxic int")
    docs = docs_of(spark, [*texts, None, ""])
    rejected = {r.doc_id for r in score_quality(docs, train_quality_model(docs, labels)).filter("rejected").collect()}
    assert len(toxic - rejected) <= 2 and len(rejected - toxic) <= 2


def test_only_offensive_words_reach_the_driver(spark, monkeypatch):
    from tidewater.llm import weak_labels

    # made-up texts; "vexed" stands for an offensive word
    texts = [(f"text{i} about {'vexed' if i % 4 == 0 else 'calm'} things", i % 4 == 0) for i in range(400)]
    monkeypatch.setattr(weak_labels, "counted", lambda *args: pytest.fail("a table of all words goes through the driver"))
    found = weak_labels.offensive_beginnings(spark.createDataFrame(texts, "text string, toxic boolean"))
    assert 1 <= len(found) <= 2  # the word and its beginning
