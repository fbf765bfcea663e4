"""Test closed syncmers against their definition, and anchor-based text alignment and similarity."""

from pyspark.sql import functions as F

from swathkit.llm.frames import create_local_df
from swathkit.llm.syncmers import (
    closed_syncmers,
    fingerprint,
    jaccard_similarity,
    positional_match,
    with_anchors,
)
from tests.llm.corpus import documents, make_text, words
from tests.support.compare import to_tuples


def test_anchors_are_kmers_whose_minimum_smer_is_first_or_last(spark):
    tokens = words(1, 300) + ["same"] * 12
    bigrams_df = create_local_df(spark, zip(tokens, tokens[1:]), "a string, b string")
    hashes = [value for (value,) in to_tuples(bigrams_df.select(F.xxhash64("a", "b")))]
    expected = [
        i
        for i in range(len(tokens) - 5)
        if min(hashes[i], hashes[i + 4]) == min(hashes[i : i + 5])
    ]
    anchors = with_anchors(documents(spark, [" ".join(tokens)])).first().anchors
    assert [anchor.position for anchor in anchors] == expected
    assert (
        max(current - previous for previous, current in zip(expected, expected[1:]))
        <= 4
    )


def test_detects_shared_passage_offset_in_any_context(spark):
    passage = make_text("shared", 60)
    pairs = [
        (
            f"{make_text(1, 10)} {passage}",
            f"{make_text(2, 47)}\n{passage} {make_text(3, 5)}",
        ),
        (f"{make_text(2, 47)} {passage}", passage),
        (passage, passage.replace(" ", " \t")),
        (make_text(4, 80), make_text(5, 80)),
        ("山川异域风月同天寄诸佛子共结来缘", "他说山川异域风月同天寄诸佛子共结来缘"),
    ]
    df = create_local_df(spark, pairs, "a string, b string")
    df = df.select(
        closed_syncmers(F.col("a")).alias("a"), closed_syncmers(F.col("b")).alias("b")
    )
    comparison_df = df.select(
        positional_match(df.a, df.b)["shift"], jaccard_similarity(df.a, df.b)
    )
    shifts, similarities = zip(*to_tuples(comparison_df))
    assert shifts == (37, -47, 0, None, 2)
    assert 0.3 < similarities[0] < 0.7 and similarities[2:4] == (1, 0)


def test_fingerprint_handles_null_blank_short_and_long_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "two words",
        "two words",
        "other words",
        make_text(1, 200_000),
    ]
    df = with_anchors(documents(spark, texts).withColumn("anchors", F.lit("own")))
    fingerprints, anchor_counts = zip(
        *to_tuples(df.select(fingerprint(df.anchors), F.size("anchors")))
    )
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
        != fingerprints[5]
    )
    assert anchor_counts[:6] == (1,) * 6 and 75_000 < anchor_counts[6] < 85_000
    assert with_anchors(df.limit(0)).isEmpty()


def test_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    df = with_anchors(spark.range(1).selectExpr("string(id) AS text"))
    df.select(
        fingerprint(df.anchors), positional_match(df.anchors, df.anchors)
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
