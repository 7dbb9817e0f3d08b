"""The text operators against plain Python over small made-up documents."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import (
    fingerprints,
    near_duplicates,
    packing,
    page_text,
    quality,
    repeated_text,
    secret_scan,
    source_mix,
    token_store,
    tokens,
    toxicity,
)
from ledgerline.llm.batches import map_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, part string, row string"
WORDS = "the of and river stone light under morning paper window seven quiet garden letter bridge winter".split()


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def made_up_rows():
    """Near and exact copies, shared passages, odd texts, and columns named like the operators' own."""
    base, shared = prose(1, 300), prose(2, 20)
    texts = [base, base, base + " end", prose(3, 80) + "\n" + shared, shared + "\n" + prose(4, 90), "", None, " \n", "x"]
    texts += ["é" * 40 + " 😀 " + prose(5, 30), "same line\n" * 40, "token=abcdefgh12345678 " + prose(6, 40), prose(7, 6000)]
    texts += [prose(seed, 50) for seed in range(20, 40)]
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 4}", 1, 5, "p", "r") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    got = near_duplicates.near_duplicate_groups(docs).collect()
    bits = {row.doc_id: row.bits & (1 << 64) - 1 for row in got}
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert len(got) == docs.count() and {r.doc_id: r.component_id for r in got} == group
    assert sorted(r.doc_id for r in near_duplicates.keep_first(docs).collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_every_near_duplicate_group_keeps_one_row(spark):
    first, second, third = "a b c d e", "q w e r t y", "one two three four"
    rows = [(None, first), (None, first), (None, second), (3, third), (3, third), (5, third), (7, None), (7, "x y z"), (8, "")]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, first), (None, second), (3, third), (7, None), (7, "x y z")}
    assert len(kept) == 5


def test_long_posting_lists_find_the_same_groups(monkeypatch):
    rng = np.random.default_rng(5)
    flips = np.array([sum(1 << int(b) for b in rng.choice(32, 4, replace=False)) for _ in range(400)], np.uint64)
    bits = np.unique(flips)
    key = (4, 5, 6, 7)
    near = near_duplicates.link_list(bits, key)
    monkeypatch.setattr(near_duplicates, "PAIRWISE", 8)
    assert (near_duplicates.link_list(bits, key) == near).all()


def naive_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_cascade(docs, empty):
    text = {row.doc_id: row.text or "" for row in docs.collect()}
    rows = quality.quality_report(docs).collect()
    for r in rows:
        want = naive_measures(text[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    kept = quality.keep_good(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if r.kept)
    assert kept.columns == docs.columns and quality.quality_report(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    source = {row.doc_id: row.source for row in docs.collect()}
    given, target, total = defaultdict(int), {}, 0
    for row in source_mix.mix_report(docs).collect():
        assert 0 <= row.taken <= 3 * row.size
        given[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
        total += row.size
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(given[name] - target[name]) <= 3 for name in target)
    assert source_mix.mixed(docs).columns == docs.columns
    assert source_mix.mix_report(empty).count() == source_mix.mixed(empty).count() == 0


def test_secrets_equal_regular_expressions():
    # Pieces of made-up credentials, joined at random.
    named = re.compile(
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    )
    pieces = ["password", "TOKEN", "secret", "api_key", "=", ":", " ", "'", "é", "😀", "AKIA", "0123456789abcdef"]
    pieces += ["abcdefgh", "ABCDEFGHIJKL", "\n", "passw"]
    rng, scanner = random.Random(1), secret_scan.Scanner(secret_scan.BASE_RULES)
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        want = [(m.start(), m.end(), "assign") for m in named.finditer(text) if len(m[1]) >= 8]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        order = ["assign", "access", "hex"]
        assert scanner.spans(text) == sorted(want, key=lambda span: (span[0], order.index(span[2])))


def test_secrets_are_masked(docs, empty):
    masked = {row.doc_id: row.text for row in secret_scan.mask_secrets(docs).collect()}
    assert masked[11].startswith("[assign] ") and masked[6] is None and masked[0] == prose(1, 300)
    assert secret_scan.find_secrets(empty).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers(name):
    pieces = ["a", "word", " ", "  ", "\n", "é", "́x", "'s", "n't", "12", "!", "😀", "\x1c", "中文", "\t", "　", "_", ","]
    rng = random.Random(3)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 20))) for _ in range(2000)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    want = [[*one.ids, 1] for one in plain.encode_batch(texts, add_special_tokens=False)]
    got = tokens.Encoder(tokens.tokenizer_text(name)).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_composed_pieces_equal_the_tokenizers(name, monkeypatch):
    # Letters that change with their neighbours, line breaks and marks, joined at random.
    pieces = ["The", "don't", "s'", "'re", "\n", "\n\n", " ", " ", " ", "ñandú", "x1", "²", "__", "***", "“", "İ", "ΑΣ"]
    pieces += ["\ufb1d", "ﬁ", "한", "\u1112", "\u1161", "<|endoftext|>", "\r\n", ".", "\x85"]
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 500)
    definition, rng = tokens.tokenizer_text(name), random.Random(4)
    plain, encoder = Tokenizer.from_str(definition), tokens.encoder_of(definition)
    for _ in range(20):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(300)]
        want = [[*one.ids, 1] for one in plain.encode_batch(texts, add_special_tokens=False)]
        special = ["<|endoftext|>" in text for text in texts]
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert [ids for ids, named in zip(got, special) if not named] == [ids for ids, named in zip(want, special) if not named]


def test_encoder_outlives_a_task(spark):
    definition = tokens.tokenizer_text("byte_bpe_50k.json")

    def start():
        encoder = tokens.encoder_of(definition)
        seen = len(encoder.known)
        return lambda batch: {"seen": [seen] * len(encoder.encode(batch.column("text").to_pylist()))}

    docs = spark.createDataFrame([("one two three",)] * 4, "text string").coalesce(1)
    # Spark may have many idle workers, and picks any.
    seen = [map_batches(docs, start, "seen long").collect()[0].seen for _ in range(20)]
    assert max(seen) > 0


def encoded(docs, name):
    encoder = tokens.Encoder(tokens.tokenizer_text(name))
    return {row.doc_id: encoder.encode([row.text or ""])[0] for row in docs.collect()}


def test_store_round_trip(spark, docs, empty, scratch):
    definition, ids = tokens.tokenizer_text("word_bpe_49k.json"), encoded(docs, "word_bpe_49k.json")
    token_store.write_store(docs, definition, f"{scratch}/store")
    before = 0
    for row in token_store.read_digests(spark, f"{scratch}/store").orderBy("start").collect():
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids[row.doc_id]) // 4, zlib.crc32(ids[row.doc_id]))
        before += row.n_tokens
    token_store.write_store(empty, definition, f"{scratch}/none")
    assert token_store.read_digests(spark, f"{scratch}/none").count() == 0
    block = np.arange(70_000, dtype="<u4") * 3
    assert (token_store.unpack_block(token_store.pack_block(block)) == block).all()


def test_sequences_are_gapless_and_full(docs, empty):
    definition, ids = tokens.tokenizer_text("byte_bpe_50k.json"), encoded(docs, "byte_bpe_50k.json")
    sequences, pieces = defaultdict(list), defaultdict(int)
    for row in packing.packed(docs, definition).collect():
        part = ids[row.doc_id][4 * row.start : 4 * (row.start + row.length)]
        assert row.ids_crc32 == zlib.crc32(part) and row.doc_tokens == len(ids[row.doc_id]) // 4
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id] += row.length
    rows = Counter(row.doc_id for row in docs.collect())
    assert all(pieces[i] == rows[i] * len(ids[i]) // 4 for i in ids)
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE
    assert len(sequences) <= sum(pieces.values()) / packing.SEQUENCE + 2
    assert packing.packed(empty, definition).count() == 0


def assert_removal_equals_brute_force(docs):
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at : at + 50], i)
    for row in repeated_text.removal_report(docs).collect():
        data = texts[row.doc_id]
        gone = {b for at in range(len(data) - 49) if first[data[at : at + 50]] < row.doc_id for b in range(at, at + 50)}
        kept = bytes(byte for at, byte in enumerate(data) if at not in gone)
        spans = sum(at - 1 not in gone for at in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_passages_equal_brute_force(docs, empty):
    assert_removal_equals_brute_force(docs)
    assert repeated_text.removal_report(empty).count() == 0


@pytest.mark.parametrize("sampled", [1, 1 << 40])
def test_common_line_in_other_surroundings_is_not_sorted_in_one_task(spark, monkeypatch, sampled):
    monkeypatch.setattr(repeated_text, "SORTED_PIECES", 20)
    monkeypatch.setattr(repeated_text, "SAMPLED", sampled, raising=False)
    line = prose(1, 14)
    rows = [(i, f"{prose(100 + i, 12)} {line} {prose(300 + i, 12)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    sorted_together, settle = [], repeated_text.settle

    def counted(pieces):
        sorted_together.extend(row["count"] for row in pieces.groupBy("anchor").count().collect())
        return settle(pieces)

    monkeypatch.setattr(repeated_text, "settle", counted)
    assert_removal_equals_brute_force(docs)
    assert max(sorted_together, default=0) <= 20


def edited_text(text, following):
    """The text with its last quarter replaced by the start of the following one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def test_fingerprints_know_edits_from_other_texts(spark, docs, empty):
    rows = sorted({(row.doc_id, row.text) for row in docs.collect()})
    texts = [(i, text, edited_text(text or "", after or ""), after) for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]])]
    frame = spark.createDataFrame([*texts, texts[3]], "doc_id long, text string, edited string, other string")
    got = fingerprints.compare_texts(frame, ("edited", "other")).collect()
    assert len(got) == len(texts) + 1
    by_id = {row.doc_id: row for row in got}
    for i, text, edited, other in texts:
        own, changed, unlike = (fingerprints.filters_of(one or "") for one in (text, edited, other))
        assert by_id[i].fingerprint == fingerprints.encoded(own) and by_id[i].edited_fingerprint == fingerprints.encoded(changed)
        assert by_id[i].edited_likeness == fingerprints.likeness(own, changed)
        assert by_id[i].other_likeness == fingerprints.likeness(own, unlike)
    assert by_id[0].fingerprint == by_id[1].fingerprint and by_id[0].other_likeness == 1
    assert all(by_id[i].edited_likeness > 0.4 > by_id[i].other_likeness for i in range(20, 32))
    assert fingerprints.compare_texts(empty.withColumnRenamed("part", "edited"), ("edited",)).count() == 0


def test_edits_of_monotonous_and_short_texts_are_known():
    texts = ["same line\n" * 40, "ab " * 70, prose(1, 9), "x" * 300, prose(2, 40) + "na " * 400]
    for text in texts:
        for following in (prose(11, 400), "another line\n" * 90):
            own, other = fingerprints.filters_of(text), fingerprints.filters_of(following)
            edited = fingerprints.filters_of(edited_text(text, following))
            assert fingerprints.likeness(own, edited) > max(0.2, fingerprints.likeness(own, other))


def test_entropy_of_windows():
    data = np.frombuffer(prose(9, 60).encode(), np.uint8)
    for at, bits in enumerate(fingerprints.entropies(data)):
        share = np.bincount(data[at : at + 64]) / 64
        share = share[share > 0]
        assert bits == pytest.approx(-(share * np.log2(share)).sum(), abs=1e-4)


def test_article_without_the_rest(spark):
    page = """<html><head><title>no</title><style>p{}</style></head><body><header>Site name</header>
    <nav><a href=/>Home</a> <a href=/a>About us</a></nav><div class="cookie-notice">We use cookies here</div>
    <article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text<br>goes on<p>Second<script>var p="</p>"</script></p>
    <div class="comments"><p>Nice one, thanks a lot for it</p></div></article><aside>More of this</aside>
    <footer>&copy; nobody</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    got = {row.page_id: (row.text, row.n_chars) for row in page_text.extract_text(pages).collect()}
    text = "A & B\nFirst bold text goes on\nSecond"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize(
    "before, after",
    [
        ('<body class="has-sidebar"><article>', "</article>"),
        ('<main class="no-sidebar">', "</main>"),
        ('<article class="post comments-open">', "</article>"),
        ('<div class="with-sidebar"><article>', "</article></div>"),
        ('<main><div class="with-sidebar"><article>', "</article></div></main>"),
        ('<div class="with-sidebar"><div role="main">', "</div></div>"),
    ],
)
def test_names_of_wrappers_keep_the_article(before, after):
    text = "A long enough first paragraph of the article"
    comments = '<div class="comments"><article><p>Nice one, thanks a lot for it</p></article></div>'
    page = f"{before}<p>{text}</p>{comments}{after}{comments}"
    assert page_text.main_text(page, page_text.block_tree()) == text


PROSE = "A long enough paragraph of the article with as many words as people write when they have something to say"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p>x <![ y</p></article>", "x"),
        ("<html><head><title>T</title><body><article><p>@</article>", "@"),
        ("<article><p>@</p><section class='social-history'>@</section><h2 id=related-work>Related work</h2>@</article>", "@\n@\nRelated work\n@"),
        ("<title>T</title><ul><li><a>Home</a><li><a>About us</a><li>Contact</ul><h1>Heading of the whole page</h1><p>@<p>@", "Heading of the whole page\n@\n@"),
        ("<article><p>@</p><ul><li><a>Home</a><li><a>About us</a></ul><p><a>One</a> <a>Two</a></p></article>", "@"),
        ("<article><p>@</p><div class='comment-list'>@</div><div id=ad-300>@</div></article>", "@"),
        ("<article><p>@</p><!-- x <p>@</p></article>", "@\nx\n@"),
    ],
)
def test_articles_of_untidy_pages(page, text):
    assert page_text.main_text(page.replace("@", PROSE), page_text.block_tree()) == text.replace("@", PROSE)


def test_broken_markup_is_read_in_linear_time(spark):
    parts = ["<", "<!", "<!--", "-->", "<![", "]]>", "<![CDATA[", "<?", "</", "<a ", "<p>", "</p>", "<article>", "<head>", "<script>"]
    parts += ["</script>", "<textarea>", "&", "&#x", "&#999999999999;", "&amp", ">", "'", '"', "=", "é", " ", "\n", "\0", "<a href='", "<svg>"]
    rng = random.Random(2)
    for _ in range(3000):
        page_text.main_text("".join(rng.choices(parts, k=rng.randint(1, 25))), page_text.block_tree())
    # Minutes each, if every start were looked up to the end.
    for part in parts:
        page_text.main_text(part * 100_000, page_text.block_tree())
    rows = [(1, "u", "<article><p>x"), (1, "u", "<article><p>x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [tuple(row) for row in page_text.extract_text(pages).collect()] == [(1, "u", "x", 1)] * 2
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_toxicity_of_unseen_spellings():
    # A made-up insult in many spellings stands for a toxic vocabulary.
    endings = ["", "s", "er", "ing", "ish", "o", "ed", "y", "ness", "ly"]
    texts = [prose(i, 120) + (f" grobnik{endings[i % 10]} " if i % 4 == 0 else " ") + prose(i + 999, 60) for i in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    model = toxicity.train(texts[:300], labels[:300])
    scores = model.scores([*texts[300:], f"{prose(7, 50)} grobnikkk", ""])
    assert ((scores[:100] >= 0.7) == np.array(labels[300:], bool)).mean() > 0.95
    assert scores[100] >= 0.7 > scores[101]
    assert (toxicity.train([], []).scores(["a"]) < 0.5).all()


def test_toxic_words_weigh_the_same_at_every_place():
    # Two made-up insults that only together make a text toxic.
    odds = np.zeros(toxicity.BUCKETS, np.float32)
    odds[toxicity.ngrams_of(["grobnik", "snarfel"])[0]] = 40
    model = toxicity.ToxicityModel(odds, -4.0)
    assert model.scores(["a " * 40 + "grobnik" + " a" * 40])[0] < 0.5
    texts = ["a " * before + "grobnik snarfel" + " a" * after for before in range(40) for after in (0, 30)]
    assert model.scores(texts) == pytest.approx(1 / (1 + np.exp(-1.0)))


def test_pipeline_stages_keep_columns(spark, docs):
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, rows, "").cache()
        assert after.count() > 0
        if name != "sequence_packing":
            assert after.columns == docs.columns, name
            rows = after
