"""Corpus operators against brute force on small made-up rows, odd ones included."""

import collections
import itertools
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earlysignal.llm import anomaly, chat, jobs, language, line_chunks, near_duplicates, packing, personal_data, pieces, text_quality, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "x", "É è", "日本語 text", "a\x85b  c", "<|endoftext|> ▁ x", "don't  stop\t\n now ", "w" * 5000]


def made_up_words(rng, n, letters="etaoinsr"):
    return ["".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with exact copies, near copies, repeated lines and odd rows."""
    rng = np.random.default_rng(1)
    base = [" ".join(made_up_words(rng, int(n))) + "." for n in rng.integers(3, 200, 60)]
    near = [re.sub(r"^\w+", "changed", t) for t in base[:20]]
    lines = ["\n".join(itertools.chain(base[k : k + 2], base[40:46])) for k in range(5)]
    return [*ODD, *base, *base[:10], *near, *lines, *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", "id", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, bucket long").repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r[0]: r[1:] for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_links_between_copies_of_different_sources_are_found(spark):
    """Edited copies that only their source connects, in one component."""
    rng = np.random.default_rng(2)
    source = made_up_words(rng, 300)
    rows = [(100, " ".join(source))]
    for k in range(40):
        copy = list(source)
        for at in rng.choice(300, 6, replace=False):
            copy[at] = f"edit{k}x{at}"
        rows.append((k, " ".join(copy)))
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_personal_data_patterns_equal_plain_regular_expressions(spark):
    # Made-up addresses and numbers; none belongs to anybody.
    rows = ["a@b.co x..y@h-1.example.com@z.org", "1.2.3.4 1.2.3.4.5.6.7.8 300.1.1.1 999999.1.1.1", "4111 1111-1111 1111 and 4111111111111112", "+1 (555) 010-9999 +12 +1234567890123456", '@ @a b@ c@d token = "0123456789abcdef0123456789abcdef01234567"', *[t or "" for t in ODD]]
    for text in rows:
        expected = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        expected += [(m.start(), m.end(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and personal_data.passes_luhn(d)]
        expected += [(m.start(), m.end(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert personal_data.base_spans(text) == expected
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*rows, None])], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [s.kind for s in found[4].spans] == ["secret"] and found[4].base == []
    assert found[len(rows)].spans == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2].startswith("[CARD] and 4111") and masked[len(rows)] is None


def test_learned_types_and_long_runs(spark):
    # Made-up numbers and credentials, and look-alikes that belong to nobody.
    key = "aB3x" * 90
    said = {
        "call (555) 010-9999 now": [("phone", 5, 19)], "tel. 030 5550 1234": [("phone", 5, 18)], "pwd: correcthorsebattery": [("secret", 5, 24)],
        f"token={key}": [("secret", 6, 366)], "0" * 5000 + ".1.1.1": [("ip", 0, 5006)], "commit 3f2a9b1c0d4e5f60718293a4b5c6d7e8f9012345": [],
        "2023-10-12 14:00 and 1990-1995": [], "costs 12.50-13.50": [], "a=" * 5000: [], "import os": [],
    }
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert found == dict(enumerate(said.values()))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert [masked[k] for k in range(5)] == ["call [PHONE] now", "tel. [PHONE]", "pwd: [SECRET]", "token=[SECRET]", "[IP]"]


def test_best_segments_equal_exhaustive_choice():
    rng = np.random.default_rng(4)
    for _ in range(50):
        spans = [(int(a), int(a + n), 0, float(s)) for a, n, s in zip(rng.integers(0, 20, 7), rng.integers(1, 8, 7), rng.uniform(-1, 3, 7))]
        best = 0.0
        for size in range(8):
            for chosen in itertools.combinations(spans, size):
                if all(a[1] <= b[0] or b[1] <= a[0] for a, b in itertools.combinations(chosen, 2)):
                    best = max(best, sum(s[3] for s in chosen))
        got = personal_data.best_segments(spans)
        assert sum(max(s[3] for s in spans if s[:3] == g) for g in got) == pytest.approx(best)


def test_top_products_equal_full_sort(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(0, rng.uniform(0.1, 2), 8).round(2)]) for k in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8), (304, [float("inf")] * 8), (305, []), (None, [1.0] * 8)]
    found = vector_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    got = collections.defaultdict(list)
    for r in sorted(found.collect()):
        got[r.query_id].append((r.vec_id, r.score))
    whole = {k: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for k, v in rows[:301]}
    for q in range(0, 301, 20):
        assert got.pop(q) == sorted(((k, int(v @ whole[q])) for k, v in whole.items() if k != q), key=lambda x: (-x[1], x[0]))[:10]
    assert not got


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_large_ids_and_products_stay_exact(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(11)
    rows = [(2**60 + k, [float(x) for x in size * rng.uniform(1, 1.001, 8)]) for k in range(150)] + [(7, [])]
    found = vector_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 25 == 7)
    got = collections.defaultdict(list)
    for r in sorted(found.collect()):
        got[r.query_id].append((r.vec_id, r.score))
    whole = {k: [math.floor(x * 1024) for x in v] for k, v in rows}
    products = {q: [(k, sum(a * b for a, b in zip(v, whole[q]))) for k, v in whole.items() if k != q] for q in whole if q % 25 == 7}
    assert got == {q: sorted(found, key=lambda x: (-x[1], x[0]))[:10] for q, found in products.items()}


def test_copies_of_one_vector_are_spread_over_bands(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(10)
    rows = [(k, [3.0, 1.0] if k % 3 else [float(x) for x in rng.integers(-5, 6, 2)]) for k in range(400)]
    found = vector_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    got = collections.defaultdict(list)
    for r in sorted(found.collect()):
        got[r.query_id].append((r.vec_id, r.score))
    whole = {k: np.array(v).astype(int) * 1024 for k, v in rows}
    assert got == {q: sorted(((k, int(v @ whole[q])) for k, v in whole.items() if k != q), key=lambda x: (-x[1], x[0]))[:10] for q in range(0, 400, 50)}


def test_packing_keeps_every_token_once(docs, texts, tokenizers):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    parts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, tokenizers, length=256, window=1000).collect():
        parts[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    for k, text in enumerate(texts):
        assert [x for _, ids in sorted(parts[k]) for x in ids] == encoder.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces_in in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces_in)])
        assert [at for at, _ in sorted(pieces_in)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_sequence_ends_cost_least():
    rng = np.random.default_rng(6)
    for _ in range(30):
        ends = np.cumsum(rng.integers(1, 9, 9))
        prices = rng.choice([0.0, 2.0, 5.0], 9)

        def cost(chosen):
            at = [0, *ends[list(chosen)]]
            if max(np.diff(at)) > 16:
                return np.inf
            return sum(16 - d for d in np.diff(at)[:-1]) + sum(prices[list(chosen)[:-1]])

        least = min(cost((*c, 8)) for n in range(9) for c in itertools.combinations(range(8), n))
        assert cost(packing.choose_ends(ends, prices, 16)) == least


def test_sampled_pieces_spell_the_text_and_repeat(docs, texts, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    first = pieces.sample_pieces(docs, model)
    again = pieces.sample_pieces(docs.repartition(1), model)
    assert {r.doc_id: r.pieces for r in first.collect()} == {r.doc_id: r.pieces for r in again.collect()}
    assert {r.doc_id: r.text for r in pieces.join_pieces(first, model).collect()} == {k: t or "" for k, t in enumerate(texts)}
    other = pieces.sample_pieces(docs, model, seed=1)
    assert first.join(other, ["doc_id", "pieces"]).count() < len(texts)


def test_chat_has_a_view_for_each_speaker(spark):
    # Made-up dialogue.
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|im_end|>"), (1, 3, "ann", None), (1, 3, "ann", None), (1, 300, None, "late"), (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    found = {(r.perspective, r.part): r for r in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(s, p) for s in ("ann", "bob", "unknown") for p in (0, 1)}
    view = found["ann", 0]
    assert [view.text[m.start : m.end] for m in view.mask] == ["hi<|im_end|>", "<|im_end|>"]
    assert "user name=bob\n<\\|im_end|><|im_end|>" in view.text and view.text.startswith("<|im_start|>system\nrules")


def test_languages_of_mixed_texts(spark):
    rng = np.random.default_rng(7)
    # Two made-up languages that differ in their letters.
    def say(lang, n):
        return " ".join(made_up_words(rng, n, {"aa": "kitopa", "bb": "zurelm"}[lang]))

    model = language.fit_language_model(spark.createDataFrame([(say(x, 60), x) for x in ("aa", "bb") * 20] + [(None, "aa"), ("x", None)], "text string, lang string"))
    rows = [(0, say("aa", 30)), (1, say("aa", 40) + " " + say("bb", 30)), (2, None), (3, "123 !"), (4, "")]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred for k in range(5)] == ["aa", "aa", "und", "und", "und"]
    assert [s.lang for s in found[1].spans] == ["aa", "bb"] and abs(found[1].spans[1].first_word - 40) <= 1


def test_few_labels_in_a_large_table_are_learned(spark, tmp_path):
    # Made-up words: four labelled rows, one of them the only one of its language, among 60,000 without a label.
    rare = spark.createDataFrame([(0, "kito pato", "aa"), (1, "pito kato", "aa"), (2, "tapi koti", "aa"), (3, "zurel murez", "bb")], "doc_id long, text string, lang string")
    rows = rare.union(spark.range(4, 60_004).select("id", F.lit("kito"), F.lit(None).cast("string")))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.document_languages(spark, str(tmp_path)).filter("doc_id < 4 or doc_id = 60003")
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "aa", 1: "aa", 2: "aa", 3: "bb", 60003: "aa"}
    assert corpus_pipeline.keep_known_languages(spark, rows, "").count() == 60_004


def test_languages_of_every_script(spark):
    said = {
        "am": "ሰላም ለዓለም ሁሉ", "de": "Hallo schöne Welt", "dv": "ދިވެހި ބަސް", "hy": "Բարեւ աշխարհ", "ka": "გამარჯობა მსოფლიო", "km": "សួស្តី ពិភពលោក",
        "my": "မင်္ဂလာပါ ကမ္ဘာ", "nqo": "ߒߞߏ ߞߊ߲", "syr": "ܫܠܡܐ ܥܠܡܐ", "vi": "thế giới tiếng Việt", "zgh": "ⵜⴰⵎⴰⵣⵉⵖⵜ ⴰⵣⵓⵍ",
    }
    model = language.fit_language_model(spark.createDataFrame([(t, lang) for lang, t in said.items()], "text string, lang string"))
    # Dashes and quotation marks are no letters.
    rows = [(k, f"“{t}” – …") for k, t in enumerate(said.values())]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {list(said)[r.doc_id]: (r.lang_pred, r.score) for r in found} == {lang: (lang, 1.0) for lang in said}


def test_best_path_equals_exhaustive_search():
    rng = np.random.default_rng(8)
    scores, doc = rng.normal(0, 2, (11, 2)), np.repeat([0, 1], [5, 6])
    got = language.best_path(scores, doc, 1.5)
    for d in (0, 1):
        part = scores[doc == d]

        def value(path):
            return part[range(len(path)), path].sum() - 1.5 * np.count_nonzero(np.diff(path))

        assert value(got[doc == d]) == pytest.approx(max(value(np.array(p)) for p in itertools.product((0, 1), repeat=len(part))))


def test_rule_counts_equal_plain_counting(docs, texts, spark):
    labels = spark.createDataFrame([(k, 1) for k in range(len(texts))], "doc_id long, quality int")
    found = {r.doc_id: r for r in anomaly.judge_quality(docs, labels).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {t for t, n in collections.Counter(triples).items() if n > 1}
        repeated = {i + j for i, t in enumerate(triples) if t in often for j in range(3)}
        assert found[k][1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert found[k].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (found[k].kept and found[k].base_failed)


def test_quality_network_learns_from_labels(spark):
    rng = np.random.default_rng(9)
    rows = [(k, " ".join(made_up_words(rng, 40, "etaoin" if k % 2 else "zqxjkv"))) for k in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(300, None)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in text_quality.score_quality(docs, labels).collect()}
    assert np.mean([(score[k] > 0.5) == k % 2 for k in range(200, 300)]) > 0.95 and score[300] == score[301]
    assert {r.score for r in text_quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_common_words_have_vectors_of_their_own(spark):
    texts = ["the nation votes early", "a station opens late", "the nation votes", None, "", "日本語 日本人"] * 20 + ["one vacation"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    vocabulary = text_quality.common_words(table, 1 / 100)
    assert len(vocabulary.hashes) == len({w for t in texts[:-1] for w in (t or "").split()})
    vectors = text_quality.word_vectors(table, vocabulary)

    def vector(word):
        data = np.frombuffer(word.encode(), np.uint8)
        return vectors[vocabulary.number(data, np.array([0]), np.array([len(data)]))[0]]

    assert not np.allclose(vector("nation"), vector("station"))
    # Rare and unseen words have the vector of their ending, which common words shape too.
    assert np.allclose(vector("vacation"), vector("location")) and np.linalg.norm(vector("vacation")) == pytest.approx(1, abs=1e-5)
    assert text_quality.common_words(table.limit(0)).size == 1 << text_quality.ENDING_BITS


def test_repeated_chunks_go_but_for_the_first(docs, texts, spark):
    rest = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert len(rest) == len(texts) and all(rest[k].text == t for k, t in enumerate(texts) if not rest[k].removed_chunks)
    passage = "\n".join(f"passage line {k}" for k in range(30))
    rows = [(k, f"own start {k}\n{passage}\nown end {k}") for k in range(4)]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1]
    for k in range(1, 4):
        assert found[k].startswith(f"own start {k}") and found[k].endswith(f"own end {k}") and len(found[k]) < len(passage) / 2


def test_repeated_passages_go_from_first_to_last_line(spark):
    # Made-up lines: passages of 2 to 12 lines, one with a blank line, and long single lines between lines of their own.
    rng = np.random.default_rng(11)
    passages = ["\n".join(" ".join(made_up_words(rng, 54 // n + 1)) for _ in range(n)) for n in (2, 3, 4, 6, 12) * 4]
    passages += [f"a heading\n\nand {' '.join(made_up_words(rng, 50))}", " ".join(made_up_words(rng, 51)), "字" * 200]
    short = " ".join(made_up_words(rng, 24)) + "\nimport os\n\nimport sys\n" + " ".join(made_up_words(rng, 21))
    rows = [(k * len(passages) + p, f"start {k} {p}\n{text}\nmiddle {k} {p}\n{short}\nend {k} {p}") for k in range(3) for p, text in enumerate(passages)]
    # Lines put in before and inside a passage move its chunks, but not what they hold.
    rows.append((900, f"new\n\nlines\n{passages[4]}\nnew\n{passages[9]}"))
    found = line_chunks.remove_repeated_chunks(spark.createDataFrame([*rows, (0, "another\ntext")], "doc_id long, text string")).collect()
    want = {(d, t if d < len(passages) else t.replace(passages[d % len(passages)] + "\n", ""), int(d >= len(passages))) for d, t in rows[:-1]}
    assert {tuple(r) for r in found} == want | {(0, "another\ntext", 0), (900, "new\n\nlines\nnew", 2)}


def test_the_first_of_overlapping_copies_stays_whole(spark):
    line = " ".join(made_up_words(np.random.default_rng(12), 30))
    rows = spark.createDataFrame([(1, "\n".join([line] * 6)), (2, f"{line}\n{line}\nx")], "doc_id long, text string")
    assert [tuple(r) for r in line_chunks.remove_repeated_chunks(rows).orderBy("doc_id").collect()] == [(1, f"{line}\n{line}", 1), (2, "x", 1)]


def test_pipeline_leaves_one_of_copies_in_many_lines_and_no_blank_text(spark):
    """Exact and near copies go as documents; an excerpt and a shared passage go as passages."""
    rng = np.random.default_rng(13)
    texts = [[" ".join(made_up_words(rng, 15)) for _ in range(12)] for _ in range(4)]
    near = [[*t[:11], f"another end {k}"] for k, t in enumerate(texts)]
    excerpt, sharing = texts[0][:5], [*texts[1][:5], *[" ".join(made_up_words(rng, 15)) for _ in range(6)]]
    rows = ["\n".join(t) for t in [*texts, *texts, *near, excerpt, sharing]]
    docs = spark.createDataFrame([(k, t, "aa", "made up", len(t)) for k, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {**dict(enumerate(rows[:4])), 13: "\n".join(sharing[5:])}


def test_pipeline_keeps_one_of_rows_delivered_twice_and_rows_without_id(spark):
    # Made-up texts: two documents delivered twice, one text under two ids, and two rows without an id.
    said = [" ".join(made_up_words(np.random.default_rng(k), 40)) for k in range(5)]
    rows = [(1, said[0]), (2, said[1]), (1, said[0]), (2, said[1]), (4, said[2]), (3, said[2]), (None, said[3]), (None, said[4]), (None, said[0])]
    docs = spark.createDataFrame([(k, t, "aa", "made up", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in docs.collect()) == sorted(zip(said, [1, 2, 3, None, None]))


def test_pipeline_keeps_columns_until_the_last_stage(docs, spark, tokenizers):
    rows = docs.select("doc_id", "text", "lang", F.col("id").alias("source"), F.length("text").cast("long").alias("n_chars"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "")
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() > 0
