"""Results that must not lose rows: near copies, exports and strict parsing."""

import tempfile

from pyspark.sql import functions as F

from ergwire.functions import entities, times
from ergwire.operators.neardup import near_duplicate_stories
from ergwire.sources import sinks
from ergwire.sources.fetch import decode_body, http_get


def _stories(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "id long, text string").withColumn("content", F.lit(None).cast("string"))


def test_long_chain_of_near_copies_is_one_group(spark):
    # Made-up stories: each one starts a few words later than the one before.
    words = [f"w{k}" for k in range(70 * 3 + 60)]
    rows = near_duplicate_stories(_stories(spark, [" ".join(words[3 * k : 3 * k + 60]) for k in range(70)])).collect()
    assert {(r.group_id, r.group_size) for r in rows} == {(1, 70)} and len(rows) == 70


def test_near_copies_equal_brute_force_on_a_template(spark):
    # Made-up stories from one template, with more and more replaced words.
    texts = []
    for k in range(40):
        words = [f"t{j}" for j in range(80)]
        for change in range(k % 8):
            words[(k * 7 + change * 11) % 80] = f"x{k}_{change}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(76)} for t in texts]
    root = list(range(40))
    for _ in range(40):
        for a in range(40):
            for b in range(40):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    expected = {(k + 1, root[k] + 1) for k in range(40) if root.count(root[k]) > 1}
    found = near_duplicate_stories(_stories(spark, texts)).collect()
    assert {(r.id, r.group_id) for r in found} == expected


def test_csv_keeps_outer_spaces_quotes_and_line_breaks(spark):
    titles = [(1, " outer spaces "), (2, 'a "quoted" word'), (3, "two\nlines")]
    folder = sinks.write_csv(spark.createDataFrame(titles, "id long, title string"), tempfile.mkdtemp() + "/out")
    assert sorted(map(tuple, sinks.read_csv(spark, folder, "id long, title string").collect())) == titles


def test_strict_times_and_entities(spark):
    row = spark.range(1).select(
        times.stored_time_to_utc(F.lit("2024-03-01 10:00:00\n")).alias("time"),
        entities.parse_mentions(F.lit("{'org': ['BP']}")).alias("quotes"),
        entities.parse_mentions(F.lit('{"org": ["BP"]} x')).alias("more"),
    ).first()
    assert row.time is None and row.quotes == [] and row.more == []


def test_only_strings_of_valid_json_are_mentions(spark):
    # Made-up entity strings, some of them damaged.
    cases = {
        '{"org": [5, "BP", null, ["x"], true], "gpe": ["Oslo", " "]}': [("ORG", "BP"), ("GPE", "Oslo")],
        '{"org": ["BP"]} x}': [], '{"org": ["BP"]}}': [], '{"org": "BP", "gpe": ["\\u00c5re"]}': [("GPE", "\u00c5re")],
        '{"gpe": null}': [], "{}": [], '{"org": ["BP"]}  ': [("ORG", "BP")], "ORG: BP ;GPE:;X:y;GPE:a:b": [("ORG", "BP"), ("GPE", "a:b")],
    }
    found = spark.createDataFrame([(text,) for text in cases], "text string").select("text", entities.parse_mentions(F.col("text")))
    assert {text: [tuple(m) for m in mentions] for text, mentions in found.collect()} == cases


def test_fetching_refuses_files_and_reads_charsets(tmp_path):
    secret = tmp_path / "local.txt"
    secret.write_text("made up for this test")
    try:
        http_get(secret.as_uri(), 1)
    except OSError:
        pass
    else:
        raise AssertionError("a local file was read")
    assert decode_body("é".encode("latin-1"), "latin-1") == "é"
    assert decode_body("<?xml version='1.0' encoding='latin-1'?>é".encode("latin-1"), None).endswith("é")
