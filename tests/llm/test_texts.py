"""Text operators on small made-up texts: brute force, exact round trips and odd rows."""

import base64
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from heliotile.llm.bpe import encode_texts
from heliotile.llm.html_text import extract_main_text, main_text
from heliotile.llm.language_id import Pieces, _words, count_words, identify, train, word_log_probabilities
from heliotile.llm.ngram_join import jaccard_groups
from heliotile.llm.token_cache import count_tokens

SCHEMA = "doc_id long, text string, component_id string"  # the last name clashes with a result column
ODD = ["", " \n\t ", "one", "Hello, WORLD's <|endoftext|> twice  spaced \n", "Σας ΣΑΣ é 12 İ 日本語", "ab" * 30_000, None]


@pytest.fixture(scope="module")
def texts():
    """Random word sequences with edited copies and exact copies."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = [" ".join(pick.choices(words, k=pick.randrange(3, 120))) for _ in range(60)]
    for text in out[:30]:
        copy = text.split()
        for _ in range(pick.randrange(0, 4)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        out.append(" ".join(copy).upper())
    return [*out, out[0], *ODD]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_match_brute_force(spark, texts, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in range(5):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (0, texts[0], "x")]
    found = jaccard_groups(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].component_id for i in range(len(sets))] == root
    assert [by_id[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert by_id[None].component_id is None
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_encoding_equals_the_library_and_decodes(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = encode_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), path).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_use_and_extend_the_cache(spark, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, cache = Tokenizer.from_file(path), str(tmp_path / "counts")
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    for part in (rows[:40], rows):
        found = count_tokens(spark.createDataFrame(part, SCHEMA), path, cache, limit=20).collect()
        assert len(found) == len(part)
        for row in found:
            text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
            count = len(library.encode(text, add_special_tokens=False).ids)
            assert (row.n_tokens, row.n_bytes, row.over_limit) == (count, len(text.encode()), count > 20)
    again = [*rows, rows[3], (3, texts[4], "x"), (None, "no id", "x")]  # repeated rows and ids
    assert count_tokens(spark.createDataFrame(again, SCHEMA), path, cache).count() == len(again)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() == len({t or "" for t in texts}) + 1


def test_language_is_learned_from_pieces(spark):
    # made-up labelled sentences of two languages
    english = ["the cat and the dog went to the house", "this is what they have been thinking about"]
    german = ["der hund und die katze gehen in das haus", "das ist was sie sich schon gedacht haben"]
    labelled = spark.createDataFrame([(t, "en") for t in english] + [(t, "de") for t in german], "text string, language string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = train(labelled, path)
    tests = ["the dog is in the house", "die katze ist in das haus gegangen", "123 !?", "", None, "the " * 50_000, "25² ½"]
    found = identify(spark.createDataFrame([(i, t, "x") for i, t in enumerate(tests)], SCHEMA), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und", "en", "und"]
    assert all(0 <= r.score <= 1 for r in found) and np.isclose(found[2].score, 0)
    assert identify(spark.createDataFrame([], SCHEMA), model).count() == 0
    alone = spark.createDataFrame([(1, "the dog\nis in\nthe house", "x")], SCHEMA).coalesce(1)  # a batch of one text with lines
    assert [r.lang_pred for r in identify(alone, model).collect()] == ["en"]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
<div id="cookie-notice">We use cookies, many of them, for reasons that nobody reads to the end.</div>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="content"><h1>Tea &amp;
 cake</h1><p>The first paragraph, with commas, is long enough to score points.<p>The <b>second</b> one&nbsp;is long enough as well.
<div class="ad">Buy now, buy cheap, buy often, and tell all of your friends about it.</div></div>
<div class="comments"><p>Great article, thanks a lot, I have learned so much from it!</p></div><footer>About</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>Short.", "x"), (5, "<div>" * 3000 + "deep", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).orderBy("page_id").collect()
    expected = "Tea & cake\nThe first paragraph, with commas, is long enough to score points.\nThe second one is long enough as well."
    assert [r.text for r in found] == [expected, "", "", "Short.", "deep"]
    assert [r.n_chars for r in found] == [len(r.text) for r in found]


def test_main_text_keeps_an_article_inside_a_marked_wrapper():
    # made-up page; its comments are longer than the article
    first, second = "The first paragraph, with commas, is long enough to score.", "The second one is long enough to score as well."
    body = f"<h1>Tea</h1><p>{first}</p><p>{second}</p>"
    comments = '<div class="comments">' + "<article class='comment-body'><p>Great, thanks, I have learned so much from it!</p></article>" * 9 + "</div>"
    expected = f"Tea\n{first}\n{second}"
    for start, end in (
        ("<div>", "</div>"), ('<div class="has-sidebar">', "</div>"), ("<form>", "</form>"),
        ('<div class="has-sidebar"><div class="site sticky-footer">', "</div></div>"),
    ):
        assert main_text(f"<body>{start}<div>{body}</div>{comments}{end}</body>") == expected
        assert main_text(f"<body>{start}<div>{body}</div>{end}{comments}</body>") == expected
    assert main_text(f'<div class="has-sidebar"><p>{first}</p></div>') == first
    code = '<pre><code class="hljs"><span class="hljs-comment"># add them all</span> total = sum(prices)</code></pre>'
    assert main_text(f"<article><p>{first}</p>{code}</article>") == f"{first}\n# add them all total = sum(prices)"
    assert main_text('<p>Short.</p><div class="cookies"><p>We use cookies, many of them, for reasons of our own.</p></div>') == "Short."


def test_main_text_keeps_every_section_of_an_article():
    # made-up pages whose sections differ in length
    menu = '<div><a href="/a">One entry of the menu</a> <a href="/b">Another entry of the menu</a></div>'
    lines = [f"Sentence {i} is long enough to count, and it has a comma." for i in range(8)]
    long, short = "".join(f"<p>{x}</p>" for x in lines[:6]), f"<p>{lines[6]}</p>"
    end = "<div>(c) 2024</div>"
    two = ["A", *lines[:6], "B", lines[6]]
    for page, expected in (
        (f"<div><h1>T</h1><div><h2>A</h2>{long}</div><div><h2>B</h2>{short}</div><div><h2>C</h2><p>Short.</p></div></div>", ["T", *two, "C", "Short."]),
        (f"<div><h1>T</h1><div>By Ann</div><div><h2>B</h2>{short}</div><div><h2>A</h2>{long}</div></div>", ["T", "By Ann", "B", lines[6], "A", *lines[:6]]),
        (f"<h1>T</h1><section><h2>A</h2>{long}</section><section><h2>B</h2>{short}</section>", ["T", *two]),
        (f"<div><section><h1>A</h1>{long}</section><section><h2>B</h2>{short}</section></div>", two),
        (f"<div><div><h2>A</h2>{long}</div><div><h2>B</h2>{short}</div></div>", two),
        (f"<main><h1>T</h1><article><h2>A</h2>{long}</article><article><h2>B</h2>{short}</article></main>", ["T", *two]),
        (f"<h1>T</h1><article><h2>A</h2>{long}</article>", ["T", "A", *lines[:6]]),
    ):
        assert main_text(f"<body>{menu}{page}{end}</body>").split("\n") == expected


@pytest.mark.parametrize("page", ["<p>{b}x{i}", "<i><p>{b}x{i}", "{b}{p}", "<div>{b}{d}"])
def test_main_text_takes_time_in_line_with_the_page(page):
    def seconds(n):
        start = time.process_time()
        main_text(page.format(b="<b>" * n, i="</i>" * n, p="<p>x</p>" * n, d="</span><div>y" * n))
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 10 * max(seconds(20_000), 0.05)  # 16 times as long if it grew with the square


def test_rare_languages_are_learned_from_a_large_table(spark):
    # made-up labelled sentences: German has 2 rows of 602
    rows = [(f"the cat and dog number {i} went to the house", "en") for i in range(600)]
    rows += [("der hund und die katze gehen in das haus", "de"), ("das ist was sie sich schon gedacht haben", "de")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = train(spark.createDataFrame(rows, "text string, language string"), path, sample=20)
    found = identify(spark.createDataFrame([(1, "die katze ist in das haus gegangen", "x"), (2, "the dog went", "x")], SCHEMA), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["de", "en"]


def test_scoring_many_different_words_takes_little_memory():
    letters = "abcdefghijklmnopqrstuvwxyz"
    pick = random.Random(4)
    text = " ".join("".join(pick.choices(letters, k=12)) for _ in range(60_000))
    pieces = Pieces("\n".join(base64.b64encode(p.encode()).decode() + " 0" for p in [" ", *letters, "ab"]))
    words, lengths, _, _ = _words([text])
    tracemalloc.start()
    found = word_log_probabilities(pieces, np.full((len(pieces.keys), 2), 0.01), words, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (len(words), 2) and peak < 100_000_000


def test_counting_words_holds_few_texts_at_once():
    texts = [f"wort{chr(97 + k % 26)} haus " * 900 for k in range(1500)]  # made-up texts of 18 million characters in one batch
    batch = pa.RecordBatch.from_pydict({"language": ["de"] * len(texts), "text": texts})
    tracemalloc.start()
    found = {}
    for part in count_words(iter([batch])):
        for word, n in zip(part["word"].to_pylist(), part["n"].to_pylist(), strict=True):
            found[word] = found.get(word, 0) + n
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[b"haus"] == 1500 * 900 and sum(found.values()) == 2 * 1500 * 900 and len(found) == 27
    assert peak < 250 * 2**20


def test_counting_words_holds_a_small_part_of_a_batch():
    texts = [f"wort{chr(97 + k % 26)} haus " * 900 for k in range(1500)]  # made-up texts of 18 million characters in one batch
    batch = pa.RecordBatch.from_pydict({"language": ["de"] * len(texts), "text": texts})
    tracemalloc.start()
    counted = sum(sum(part["n"].to_pylist()) for part in count_words(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 2 * 1500 * 900
    assert peak < 60 * 2**20
