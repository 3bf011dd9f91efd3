import os

from ordertrail.llm.token_counts import count_tokens


def test_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello  world\n\n it's 12,5%!", "a<|endoftext|>b <|endoftext|> c", "\u3000wide\xa0 space\x1f x", "naïve 日本 🙂🙂", "   ", "tab\t\tend ", "x" * 3000, ""]
    found = {r.doc_id: r for r in count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, limit=100).collect()}
    for k, e in enumerate(Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert (found[k].n_tokens, found[k].n_bytes, found[k].over_limit) == (len(e.ids), len(texts[k].encode()), len(e.ids) > 100)
