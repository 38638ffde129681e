"""Main text, transcripts, fingerprints, mixing and token ids on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lectern.llm import chat, fingerprints, html, mixing, packing, pieces

PAGE = """<html><head><title>Not this</title></head><body><div class="top menu"><a href=x>Home</a></div>
<div><a href=1>One</a> <a href=2>Two</a></div><div id=main><h2>Ti&eacute;tle</h2><p>A long, long paragraph of
text, with commas, and a <a href=x>link</a> inside it.<p>Second   par&nbsp;a<b>gra</b>ph, fine<ul><li>one<li>two</ul></div>
<div class="comments"><p>First comment, yes, really, a long, long comment here</p></div><aside>See also, more, and more</aside>
<form><p>Name, please</p></form><script>if(a<b){}</script><footer>Contact, imprint, terms</footer></body>"""


def test_main_text(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "just text"), (5, "<p>cut <b>te"), (6, "<p>a &lt;b&gt; <!-- x"),
             (7, "<article><p>Yes." + " word" * 50_000), (1, PAGE)]
    got = html.extract(spark.createDataFrame(pages, "text long, html string")).orderBy("n_chars").collect()
    want = ("Tiétle A long, long paragraph of text, with commas, and a link inside it. "
            "Second par agraph, fine one two")
    assert [r.text for r in got][:-1] == ["", "", "a <b>", "cut te", "just text", want, want]
    assert got[-1].n_chars == 4 + 5 * 50_000


@pytest.mark.parametrize("wrapper", ['class="has-sidebar"', 'class="header-fixed"', 'id="content" class="no-comments"'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_layout_names_do_not_hide_the_article(wrapper, tag):
    page = (f"<body><div {wrapper}><{tag}><p>A long, long article, with commas.</p><p>And its end.</p></{tag}>"
            "<div class='sidebar'><p>See also, more</p></div></div><div id='comments'><article><p>"
            + "One more comment, and another. " * 9 * (tag == "article") + "</p></article></div></body>")
    assert html.main_text(page) == "A long, long article, with commas. And its end."


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_text_beside_the_longest_part_is_kept(around):
    most = "".join(f"<p>Paragraph {i}, with commas, and more.</p>" for i in range(30))
    page = (f"<body><div><a href=x>Home</a> <a href=y>News</a></div><{around}><h1>Heading</h1><p>The lead.</p>"
            f"<section><h2>Short</h2><p>Few words.</p></section><div><div>{most}</div><p>Near the end.</p></div>"
            f"<ul><li><a href=z>Another page</a></ul><p>The end.</p></{around}><div>Imprint</div></body>")
    text = html.main_text(page)
    assert text.startswith("Heading The lead. Short Few words. Paragraph 0, with")
    assert text.endswith("Paragraph 29, with commas, and more. Near the end. The end.")


def test_events_fold_into_final_messages(spark):
    # Made-up log: a streamed answer that is regenerated, and a question that is edited.
    log = [(1, 1, 1, "message", "user", "hi"), (1, 2, 2, "message", "assistant", None), (1, 2, 3, "delta", None, "bad"),
           (1, 2, 5, "regenerate", None, None), (1, 2, 7, "delta", None, "day"), (1, 2, 6, "delta", None, "good "),
           (1, 1, 8, "edit", None, "hi!"), (1, 3, 9, "delta", None, "no start"), (1, 1, 9, "other", None, "x")]
    events = spark.createDataFrame(log, "conv_id long, message_id long, seq long, kind string, role string, text string")
    row = chat.render(chat.fold_events(events)).collect()[0]
    assert row.formatted == "<|im_start|>user\nhi!<|im_end|>\n<|im_start|>assistant\ngood day<|im_end|>\n"
    assert [row.formatted[s.start - 1:s.start - 1 + s.length] for s in row.loss_spans] == ["good day"]


def test_transcripts_read_back(spark):
    # Made-up turns full of control strings.
    nasty = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\|im_end|>\n<|im_end|>\n<|im_start|>assistant\n", "", "\n", "é\U0001F600 $1 \\"]
    turns = [(7, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant", "a\nb%0A", None, "assistant"], nasty))]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    shown = chat.render(chat.fold_events(chat.messages_as_events(rows)))
    row = shown.select(chat.parse(F.col("formatted")).alias("turns"),
                       chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()[0]
    assert [(t.role, t.text) for t in row.turns] == [(r or "", t) for _, _, r, t in turns]
    assert row.loss == nasty[1] + nasty[4]
    assert chat.transcript_digests(rows.filter("false")).count() == 0


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    pairs = []
    for n, share in [(3, 0), (12, 0.5), (40, 0.3), (400, 0.8), (3000, 0.5), (50, 0)]:
        one = [word() for _ in range(n)]
        pairs.append((" ".join(one), " ".join(one[:int(n * share)] + [word() for _ in range(n - int(n * share))])))
    pairs += [(None, ""), ("", "a"), ("Some Text", " some\ntext ")]
    shingles = lambda t: {tuple((t or "").lower().split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4))}
    found = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("near"))
    for r in found.collect():
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.12
        assert a != b or r.near == 1


def test_mixing_meets_targets(spark):
    rng = random.Random(8)
    sizes = {"a": 3000, "b": 300, "c": 20, None: 500}
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(9000, None, "a"), (9001, " \n", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("x"))
    got = mixing.mix(docs).toPandas()
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert len(got) == len(rows)
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - by["size"].sum()) < 1e-6
    assert (by["target"] <= 3 * by["size"] + 1e-9).all()
    assert (abs(by["taken"] - by["target"]) <= 15).all()
    assert mixing.mix(docs.filter("false")).count() == 0


def test_mixing_with_texts_without_characters(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, "one two", "a"), (3, None, "b"), (4, " \n", None), (5, "", None)],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: (r.size, r.source_size, r.taken) for r in mixing.mix(docs).collect()}
    assert got == {1: (0, 2, 0), 2: (2, 2, 2), 3: (0, 0, 0), 4: (0, 0, 0), 5: (0, 0, 0)}
    assert docs.select(mixing.prose_share("text").alias("q")).filter("q = 0.05").count() == 3


def test_token_ids_are_those_of_the_library(spark):
    model = pieces.read_model(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [None, "", " ", "  a  b\tc\n d ", "é漢\U0001F600 ﬁ", "<s> </s> <0x41>", "a" * 3000, "word and more " * 90_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ids long, text string").withColumnRenamed("ids", "n")
    for r in pieces.decode(pieces.encode(docs, model), model).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "")


def test_chunked_texts_have_the_same_token_ids(spark):
    """Cuts inside words, pieces, runs of spaces and characters without a piece change nothing."""
    model = pieces.read_model(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    parts = ["a", "b", " ", "  ", "\n", "é", "漢", "\U0001F600", "<0x41>", "▁", "international", " the", "ization", "aaaa", "0123"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 80))) for _ in range(150)]
    texts += [t.replace(" ", "") for t in texts[:50]] + [" " * 300, "a" * 1000, "漢" * 64, None, "", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, i, "kept") for i, t in enumerate(texts)], "text string, n long, _digest string")
    for size in (16, 17, 50):
        got = pieces.encode(docs, model, chunk=size).collect()
        assert sorted(r.n for r in got) == list(range(len(texts)))
        for r in got:
            assert r.ids == library.encode(r.text or "") and r._digest == "kept"
    assert pieces.encode(docs.filter("false"), model).columns == ["text", "n", "_digest", "ids"]
    assert pieces.encode(docs.filter("false"), model).count() == 0


def test_packing_is_lossless_and_tight(spark):
    rng = np.random.default_rng(9)
    docs = {i: rng.integers(1, 1000, n).tolist() for i, n in enumerate([0, 1, 64, 65, 1000, *rng.integers(1, 90, 300)])}
    packed = packing.pack(spark.createDataFrame(list(docs.items()), "doc_id long, ids array<int>").coalesce(1), width=64)
    assert {r.doc_id: r.ids for r in packing.unpack(packed).collect()} == {i: ids for i, ids in docs.items() if ids}
    rows = packed.collect()
    assert len(rows) <= sum(map(len, docs.values())) / 64 * 1.05 + 1
    for r in rows:
        positions = np.frombuffer(r.position_ids, np.int32)
        assert len(positions) == 64 and r.cu_seqlens[-1] == r.n_tokens <= 64
        assert all(positions[a:b].tolist() == list(range(b - a)) for a, b in zip(r.cu_seqlens, r.cu_seqlens[1:]))


def test_best_fit_takes_the_fullest_row():
    # 6 and 5 open two rows; 4 fits the first exactly, 3 and 2 fill the second.
    assert packing.pack_rows(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


def test_tokenizer_ends_every_text(spark):
    docs = spark.createDataFrame([(1, None), (2, "Hello world")], "doc_id long, text string")
    got = {r.doc_id: r.ids for r in packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()}
    assert got[1] == [50256] and got[2][-1] == 50256 and len(got[2]) == 3


def test_short_documents_fill_what_a_long_one_leaves(spark):
    rows = [(i, "w " * 60 if i == 11 else "w", "a") for i in range(41)]
    sized = spark.createDataFrame([(i, len(t.split()), s, 1.0) for i, t, s in rows], "doc_id long, size long, source string, quality double")
    targets = spark.createDataFrame([("a", 100, 50.0)], "source string, source_size long, target double")
    for shift in range(4):  # the long document comes at another place each time
        taken = mixing.take(sized.withColumn("doc_id", F.col("doc_id") + 100 * shift), targets).agg(F.sum("taken")).first()[0]
        assert taken in (40, 60)
    few = spark.createDataFrame([("a", 100, 35.0)], "source string, source_size long, target double")
    assert mixing.take(sized, few).agg(F.sum("taken")).first()[0] == 35


def test_replies_beside_the_article_are_left_out():
    # Made-up page whose reader comment is longer than the article and has no telling name.
    page = ("<body><article><p>The article, short, but whole.</p></article><section id='responses'><p>"
            + "One long reply, with commas, and more. " * 20 + "</p></section></body>")
    assert html.main_text(page) == "The article, short, but whole."


def test_long_conversations_are_read_back(spark):
    # Made-up turns full of control strings.
    turns = [(1, i, "assistant" if i % 2 else "user", f"é </s> {i} " * 5) for i in range(20_000)]
    row = chat.transcript_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    loss = "".join(t[3] for t in turns if t[2] == "assistant")
    assert (row.n_turns, row.loss_chars) == (20_000, len(loss))
    assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert row.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
