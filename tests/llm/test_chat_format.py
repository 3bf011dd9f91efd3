from pyspark.sql import functions as F

from ordertrail.llm.chat_format import PARTS, format_conversations, read_turns, text_parts, trained_text


def test_texts_survive(spark):
    # Made up: texts that contain control strings, also escaped ones.
    said = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|says|>x", "<\\|end|> <\\\\|end|>", None, "", "é\n🙂<|", "[\\INST] <s>"]
    turns = spark.createDataFrame([(1, k, "assistant" if k % 2 else "user", x) for k, x in enumerate(said)], "conv_id long, turn int, role string, text string")
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    row = formatted.select("formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).first()
    assert [t.text for t in row.turns] == [x or "" for x in said]
    assert row.trained == "".join(x or "" for x in said[1::2]) and "[INST]" not in row.formatted


def test_attachments_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", " and ", None, None), ("document", None, "b.pdf", 3), ("audio", None, "c.wav", None)]
    row = format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {PARTS}")).first()
    assert "see <|image|> and <|document|><|audio|>" in row.formatted
    assert [(a.uri, a.tokens) for a in row.attachments] == [("a.png", 512), ("b.pdf", 2100), ("c.wav", 25)] and row.attachment_tokens == 2637
