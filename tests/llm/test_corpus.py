"""URL rules, mixing, quality and the pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heliotile.llm import quality
from heliotile.llm.mixing import mix
from heliotile.llm.url_filter import RULES, filter_urls


def test_longest_url_rule_wins_and_the_rest_is_judged(spark):
    urls = [
        "https://A.Example.ORG/es/1?q", "http://example.org/en/12", "http://example.org/en/2", "http://x.com/fr/", "http://x.com/de/9#f",
        "http://notexample.org/es/1", "http://x.net/fr/1", "no scheme", "", None, "http://x.net/" + "a" * 20_000,
    ]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, depth string")
    found = filter_urls(table, RULES, trees=2).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", "org/"] + [None] * 5
    assert [r.verdict for r in found[:6]] == ["block", "block", "allow", "allow", "block", "allow"]
    assert {r.verdict for r in found[6:]} <= {"allow", "block"}
    assert (found[0].host, found[0].path, found[7].host, found[9].path) == ("a.example.org", "/es/1", "", "")
    assert filter_urls(table.limit(0), RULES).count() == 0


def _used(rows, texts):
    out = {}
    for r in rows:
        out[r.source] = out.get(r.source, 0) + r.epochs_read * len(texts[r.doc_id].split())
    return out


def test_mix_hits_weights_and_passes_on_what_a_leaf_cannot_use(spark):
    # leaf tokens: a 4000, b 1000, c 100, d 4000; c can give 200 of its 1700, its sibling d takes the rest
    sizes = {"a": 400, "b": 100, "c": 10, "d": 400}
    rows = [(f"{s}{k}", "ten words " * 5, "top" if s in "ab" else "low", s) for s, n in sizes.items() for k in range(n)]
    rows = [(i, t, lang, s) for i, (_, t, lang, s) in enumerate(rows)] + [(None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"language": (F.col("lang"), {"(none)": 0.0}), "source": (F.col("source"), {"a": 1, "b": 1, "c": 1, "d": 1})}
    chosen = mix(table, levels, budget_share=6800 / 9100, epochs=2).collect()
    used = _used(chosen, {r[0]: r[1] for r in rows})
    assert used == {"a": pytest.approx(1700, abs=10), "b": pytest.approx(1700, abs=10), "c": 200, "d": pytest.approx(3200, abs=10)}
    assert {r.epochs_read for r in chosen if r.source == "b"} == {1, 2}
    again = mix(table, levels, budget_share=6800 / 9100, epochs=2).collect()
    assert sorted(map(str, again)) == sorted(map(str, chosen))
    clashing = mix(table.selectExpr("*", "1 whole", "2 stop"), levels, budget_share=6800 / 9100, epochs=2)
    assert clashing.where("whole = 1 and stop = 2").count() == len(chosen)
    assert mix(table.limit(0), levels).count() == 0


def test_pipeline_mix_repeats_documents_to_reach_the_domain_weights(spark):
    # tokens: long 16,000, medium 20,000, short 2,000; medium read once is 40 % of 50,000
    sizes = [1600] * 10 + [200] * 100 + [20] * 100
    table = spark.createDataFrame([(i, "word " * n, "en", "s") for i, n in enumerate(sizes)], "doc_id long, text string, lang string, source string")
    read = [r.doc_id for r in corpus_pipeline.mix_sources(spark, table, "").collect()]
    assert set(read) == set(range(len(sizes)))
    used = {n: sum(n for i in read if sizes[i] == n) for n in (1600, 200, 20)}
    assert used == {1600: pytest.approx(25_000, abs=1600), 200: 20_000, 20: pytest.approx(5_000, abs=20)}


def test_quality_separates_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(3)) == 0
    log_odds = quality.train(documents, labels.where(~unseen), rounds=2)
    scored = quality.score_quality(documents, log_odds).join(labels.where(unseen), "doc_id")
    right = scored.agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right >= 0.95
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "en", "s")], "doc_id long, text string, lang string, source string")
    assert quality.score_quality(odd, log_odds).count() == 2
    assert quality.score_quality(odd, quality.train(odd, labels.limit(0))).where("keep").count() == 2


def test_quality_learns_from_few_labels_in_a_large_table(spark):
    # made-up texts: every third one is shouted symbols; 1 document in 53 has a label
    text = lambda i: "#$% BUY!!! " * (20 + i % 7) if i % 3 == 0 else f"The river town {i} kept its old mill, and people still visit. " * (3 + i % 5)
    documents = spark.createDataFrame([(i, text(i), "en", "s") for i in range(6000)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 6000, 53)], "doc_id long, quality int")
    scored = quality.score_quality(documents, quality.train(documents, labels, sample=200, rounds=1))
    assert scored.where(F.col("keep") != (F.col("doc_id") % 3 > 0)).count() < 60
