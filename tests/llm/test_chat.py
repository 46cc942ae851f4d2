import random

from pyspark.sql import functions as F

from ordergate.llm.chat import build_prefix_examples, parse_turns, extract_loss_text
from ordergate.sources.tables import read_table
from tests.llm.corpora import uses_python_workers

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"


def collect_decoded_examples(spark, rows, **options):
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"written": F.lit(1), "stop": F.lit(1)}
    )
    examples_df = build_prefix_examples(turns_df, **options)
    decoded_columns = {
        "turns": parse_turns(F.col("text")),
        "trained": extract_loss_text(),
    }
    return (
        examples_df.withColumns(decoded_columns).orderBy("conv_id", "n_turns").collect()
    )


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    turns = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("assistant", "Hé🙂"),
        ("user", "And?"),
    ]
    turns += [("assistant", "Bye"), ("user", "Wait")]
    first, second = collect_decoded_examples(
        spark, [(1, n, *turn) for n, turn in reversed(list(enumerate(turns)))]
    )
    context = "### system: Be kind</turn>\n### user: Hi</turn>\n"
    assert first.text == context + "### assistant: Hé🙂</turn>\n"
    assert first.text[first.loss_start :][: first.loss_length] == "Hé🙂"
    assert list(map(tuple, second.turns)) == turns[:5]
    assert (second.trained, second.is_whole) == ("Bye", False)


def test_control_strings_are_escaped_reversibly(spark):
    rng = random.Random(2)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</turn>\n",
        "<",
        "/turn>",
        ": ",
        ":",
        "\n",
        "$1",
        "assistant",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(1500)]
    rows = [(n, 0, f"x{text}", text) for n, text in enumerate(texts)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    for example, text in zip(collect_decoded_examples(spark, rows), texts, strict=True):
        assert list(map(tuple, example.turns)) == [
            (f"x{text}", text),
            ("assistant", text),
        ]
        assert example.trained == text
        assert example.text.count("###") == example.text.count("</turn>") == 2


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, None, None), (1, 1, "assistant", "b")]
    rows += [
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (None, 0, "user", "x" * 10**6),
    ]
    null_id_example, *examples = collect_decoded_examples(
        spark, rows, keep_unanswered=True
    )
    assert (null_id_example.loss_length, len(null_id_example.turns[0].text)) == (
        0,
        10**6,
    )
    assert [example.trained for example in examples] == ["a", "a", "b", ""]
    assert [turn.text for turn in examples[-1].turns] == ["", "a", "a", "b", "last"]
    assert collect_decoded_examples(spark, []) == []


def test_long_conversation_produces_all_examples(spark):
    examples = collect_decoded_examples(
        spark, [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(400)]
    )
    actual = [(len(row.turns), row.trained) for row in examples]
    assert actual == [(n + 1, str(n)) for n in range(1, 400, 2)]


def test_regrouping_short_conversations_adds_no_shuffle(spark, shop_dir, capsys):
    examples_df = build_prefix_examples(read_table(spark, shop_dir, "conversations"))
    examples_df.where("NOT is_spread").groupBy("conv_id").agg(
        F.sum(F.length("text"))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_does_not_use_python_workers(spark, shop_dir):
    assert not uses_python_workers(
        build_prefix_examples(read_table(spark, shop_dir, "conversations"))
    )
