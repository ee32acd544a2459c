"""Corpus operators against plain models, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedkeeper.llm import (components, decontaminate, language_model, main_text, mixing, near_copies, quality, secrets,
                            shared_lines, token_files, web_archives)

DOCS = "doc_id long, text string, lang string, source string, failed int, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, repeated lines, junk, blanks, nulls and a very long one."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "Straße", "été", "data", "a", "x|y", "$$$", "ends.", "UP", "it's", "0", "10x", "naïve"]
    vocabulary += ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = "  Shared Footer line "
    rows = [line(rng.randint(3, 90)) + "\n" + line(8) + ("\n" + shared if k % 2 else "") for k in range(40)]
    rows += [rows[3], rows[3] + " tail", None, "", " \t\n ", "one", "a b a b a b a b", line(30_000), rows[5].upper()]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k == 7 else "en", ["hot", "", None, "web2"][min(k % 7, 3)], 1, "k") for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_measurements(spark, docs, texts):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    rows = quality.ledger(docs).select("row.doc_id", "measured.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {k: expected(t) for k, t in texts.items()}


def test_windows_repeat_only_if_their_whole_hashes_are_equal(spark, monkeypatch):
    monkeypatch.setattr(quality, "word_hashes", lambda words, length: F.transform(words, lambda w: w.cast("long")))
    hashes = spark.createDataFrame([(["8", "9", "1024", "8", "-7", "-8"],)], "words array<string>")
    assert hashes.select(quality._repeated_places(F.col("words"))).first()[0] == [0, 3]


def test_quality_policies_and_ablations(spark, docs):
    judged = quality.ledger(docs).select("row.doc_id", "failed").collect()
    masks = {r.doc_id: r.failed for r in judged}
    every = quality.mask(quality.STANDARD)
    kept = quality.passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, m in masks.items() if not m & every}
    for row in quality.ablations(quality.ledger(docs), [quality.STANDARD]).collect():
        bit = 1 << [rule.name for rule in quality.RULES].index(row.rule)
        assert row.only_this == sum(m & every == bit for m in masks.values())
        assert row.failing == sum(bool(m & bit) for m in masks.values())
    assert quality.passing(empty(spark)).count() == 0


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "en", "1", 10), ("a", "en", "2", 1000), ("b", "en", "3", 1000)],
                                   "domain string, lang string, source string, tokens long")
    got = {r.source: r.budget for r in mixing.leaf_budgets(leaves, ["domain", "lang", "source"], {}, 800, 1).collect()}
    assert got == pytest.approx({"1": 10, "2": 390, "3": 400})


def test_mix_takes_whole_epochs_and_a_prefix(spark, docs):
    tree = mixing.source_tree(docs)
    thin, leaves = mixing.plan_mix(docs, tree)
    taken = mixing.taken_epochs(thin.join(leaves, list(tree))).collect()
    rows = [r.asDict() for r in thin.collect()]
    budgets = mixing.leaf_budgets(thin.groupBy(*tree).agg(F.sum("n_tokens").alias("tokens")), list(tree)).collect()
    for leaf in budgets:
        mine = [r for r in rows if all(r[c] == leaf[c] for c in tree)]
        tokens = sum(r.n_tokens for r in taken if all(r[c] == leaf[c] for c in tree))
        assert leaf.budget - max(r["n_tokens"] for r in mine) - 1 <= tokens <= leaf.budget + 1e-6
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(empty(spark)).count() == 0


def test_contained_items(spark, docs, texts):
    plain = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    grams = lambda t: {tuple(w[i:i + 5]) for w in [plain(t)] for i in range(len(w) - 4)}
    items = {1: texts[4], 2: " ".join((texts[47] or "").split()[500:530]), 3: "one two", 4: None, 5: "never seen words in any text here"}
    found = decontaminate.contained_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    want = {(d, i) for i, item in items.items() if grams(item) for d, t in texts.items()
            if len(grams(item) & grams(t)) >= 0.8 * len(grams(item))}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) >= 2
    kept = decontaminate.without_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == set(texts) - {d for d, _ in want}


def test_a_repeated_id_drops_no_other_text(spark):
    """Rows with id 7 hold a copy, an item and a clean text; rows without an id are judged, too."""
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))
    first, item, clean, other = text(), text(), text(), text()
    rows = [(1, first), (7, first), (7, item), (7, clean), (None, other), (None, "x " + item)]
    docs = spark.createDataFrame([(k, t, "en", "s", 0, "") for k, t in rows], DOCS)
    items = spark.createDataFrame([(None, item), (3, None)], "item_id long, text string")
    left = {(r.doc_id, r.text) for r in decontaminate.without_items(docs, items).collect()}
    assert left == {(1, first), (7, first), (7, clean), (None, other)}
    assert sorted(str(r.doc_id) for r in decontaminate.contained_items(docs, items).collect()) == ["7", "None"]
    single = {(r.doc_id, r.text) for r in near_copies.one_of_each(docs.unionAll(docs)).collect()}
    assert single == {*rows} - {(7, first)}


def test_near_copies(spark, docs, texts):
    def mark(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    marks = {k: mark(t) for k, t in texts.items()}
    group = {k: k for k in marks}
    for _ in marks:
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4) for a in marks}
    got = near_copies.grouped(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r["first"].doc_id) for r in got} == {k: (marks[k], group[k]) for k in marks}
    assert {r.doc_id for r in near_copies.one_of_each(docs).collect()} == set(group.values())
    assert near_copies.grouped(empty(spark)).count() == 0


def test_every_close_pair_is_found_once(spark):
    rng = random.Random(1)
    marks = {rng.getrandbits(64) for _ in range(60)}
    marks |= {m ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for m in list(marks) for _ in range(3)}
    signed = [(i, m - (m >> 63 << 64)) for i, m in enumerate(sorted(marks))]
    got = near_copies.close_pairs(spark.createDataFrame(signed, "id long, fingerprint long")).collect()
    want = {(i, j) for i, a in signed for j, b in signed if i < j and ((a ^ b) % 2**64).bit_count() <= 4}
    assert len(got) == len(want) and {tuple(sorted(p)) for p in got} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component for r in components.connected(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_shared_lines(spark, docs, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    used = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    rows = shared_lines.apply_bitmaps(docs, shared_lines.keep_bitmaps(docs)).collect()
    want = {}
    for k, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if used[key(x)] < 10]
        want[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == want and used["shared footer line"] >= 10
    first = shared_lines.apply_bitmaps(docs, shared_lines.keep_bitmaps(docs, 2, keep_first=True))
    lines = Counter(key(x) for r in first.collect() for x in r.text.split("\n") if key(x))
    assert set(lines) == set(used) and max(lines.values()) == 1


def test_token_files(spark, docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    start, want = 0, []
    for k in sorted(texts):
        ids = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 1]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.encoded(docs).collect()) == want
    assert token_files.encoded(empty(spark)).count() == 0


def test_words_of_letters_are_encoded_once_and_on_their_own(monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer, lines = Tokenizer.from_file(path), []

    class Recording:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            lines.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files, "_known", {})
    monkeypatch.setattr(token_files, "_tokenizer", lambda definition: Recording())
    texts = ["Plorvane quistel", "plorvane) (quistel# \"plorvane\" quistel's'", "plorvane*** \u0130stel \ufb1d\u05d0 stra\u00dfe"]  # made up for the test
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    got = [np.frombuffer(ids, "<u4").tolist() for text in texts for ids in token_files.encode([text], definition)]
    assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(lines[0].split()) == ["plorvane", "quistel"]
    assert [word for line in lines for word in line.split()].count("plorvane") == 1


def test_special_tokens_inside_texts_keep_their_ids():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = ["<|endoftext|>", "One<|endoftext|>Two. <|startoftext|><|endoftext|>\n three", "<|ENDOFTEXT|> a <|endoftext|", "plain",
             "<|EndOfText|><|endoftext|>"]
    with open(path, encoding="utf-8") as file:
        got = [np.frombuffer(ids, "<u4").tolist() for ids in token_files.encode(texts, file.read())]
    assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts] and got[0] == [49407]


def test_packing_round_trip():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, 1 << width, 50) for width in (1, 3, 16, 59, 8, 1, 31)]).astype(np.uint64)
    counts = np.array([1, 99, 120, 130])
    words, firsts = token_files.pack(ids, counts)
    assert np.array_equal(token_files.unpack(words), ids)
    assert np.array_equal(token_files.unpack(words[firsts[1]:firsts[2]]), ids[1:100])


def test_language_model(spark, docs, texts):
    held = {k for k in texts if zlib.crc32(str(k).encode()) % 7 == 2}
    tokens = {k: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for k, t in texts.items()}
    counts = Counter(w for k, t in tokens.items() if k not in held for w in t)
    total = sum(counts.values())
    rows = language_model.scored(docs, language_model.is_held_out(docs["doc_id"]), bucket_bytes=20_000).collect()
    assert {r.doc_id for r in rows} == set(texts)
    runs = [Counter(tuple(t[i:i + n]) for k, t in tokens.items() if k not in held for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    once, twice = (sum(n == times for n in counts.values()) for times in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)

    def chance(context: tuple, word) -> float:
        """Along the failure arcs from the state of ``context``, if there is one."""
        if not context:
            return (counts[word] - discount if counts[word] else discount * len(counts)) / total
        below, state = chance(context[1:], word), runs[len(context) - 1][context]
        prior = language_model.PRIORS[len(context) - 1]
        return (runs[len(context)][*context, word] + prior * below) / (state + prior) if state else below

    for r in rows:
        mine = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(tuple(mine[max(0, i - 2):i]), w)) for i, w in enumerate(mine)))
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(mine), sum(counts[w] > 0 for w in mine), total)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in rows if not r.held_out) > sum(r.base_score for r in rows if not r.held_out)


def test_archives(spark):
    big = "<p>café</p>" * 40
    pages = {5: big, 2: big, 9: None, 7: "tiny", 8: "tiny", 4: "a\r\n\r\nb" * 50}
    df = spark.createDataFrame([(k, "http://h/\r\n" if k == 5 else None, h) for k, h in pages.items()], "page_id long, url string, html string")
    import tempfile
    root = tempfile.mkdtemp(prefix="archives-")
    web_archives.write_single_streams(df, f"{root}/a")
    web_archives.normalise(spark, f"{root}/a", f"{root}/b")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archives.read_archives(spark, f"{root}/b").collect()}
    raw = {k: (h or "").encode() for k, h in pages.items()}
    assert got == {k: (len(b), hashlib.sha256(b).hexdigest(), "revisit" if k == 5 else "response", 2 if k == 5 else None) for k, b in raw.items()}


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav>Menu</nav><div class='cookie-notice'>Accept</div>"
            "<div class='post-12'><h1>Head &amp; line</h1><p>First\n  <b>bold</b> text<p>Second &eacute;<ul><li>item</ul>{}</div>"
            "<div class=sidebar>More</div><section id='comments'><p>I agree</p></section><footer>(c)</footer></body>")
    rows = [(1, "http://h/1", page.format("")), (2, "http://h/2", page.format("<script>x='</p>'</script><form>f</form>")),
            (3, None, None), (4, "http://g/", "plain < text"), (5, "http://h/3", "<body><p>Other layout</p>")]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Head & line\nFirst bold text\nSecond é\nitem"
    assert got == {1: article, 2: article, 3: "", 4: "plain < text", 5: "Other layout"}


@pytest.mark.parametrize("attributes", ['style="overflow: hidden"', "title='The hidden cost'", "data-x = 'a' alt=\"a class='ad' b\"",
                                        "aria-hidden=false", "href=/a/hidden", 'title="never closed hidden'])
def test_only_an_attribute_of_that_name_hides(attributes):
    shown = [b.text for b in main_text.blocks(f"<body {attributes}><div {attributes}><p>Story</p></div></body>")]
    assert shown == ["Story"]
    assert not main_text.blocks("<body><p class=x HIDDEN>Story</p></body>")


STORY = "<h1>Head</h1><p>" + "A long story. " * 20


@pytest.mark.parametrize("page", [
    f"<div class='page has-sidebar'>{STORY}</div>", f"<form id=aspnet><nav>Menu</nav><div>{STORY}</div></form>",
    f"<div class='sidebar-layout'>{STORY}<div class=sidebar>More</div></div>", f"<div class=related>{STORY}</div><p>Short</p>",
    f"<form>{STORY}<section id=comments>{'<p>I agree with all of it.' * 90}</section></form>"])
def test_wrappers_of_the_article_are_kept(page):
    texts = [b.text for b in main_text.blocks(f"<body>{page}</body>")]
    assert texts[:2] == ["Head", ("A long story. " * 20).strip()] and texts[2:] in ([], ["Short"])


def test_asides_longer_than_the_article_are_dropped():
    long = "<p>We and our partners value it. " * 50
    for aside in ("div class=cookie-consent", "section id=comments", "footer", "div class=sidebar", "div hidden"):
        page = f"<body><div class=post><p>Short story</div><{aside}>{long}</{aside.split()[0]}></body>"
        assert [b.text for b in main_text.blocks(page)] == ["Short story"]


def test_ids_made_of_headings_mark_no_aside():
    chapters = "<h2 id='related-work'>Related</h2><p>One<section id='search-methods'><p>Two</section><section id=sharing><p>Three</section>"
    expected = ["Related", "One", "Two", "Three"]
    rest = "<p>" + "More of it. " * 20
    assert [b.text for b in main_text.blocks(f"<body><article>{chapters}{rest}</article>")][:4] == expected
    assert [b.text for b in main_text.blocks(f"<body><div class=post>{chapters}{rest}</div>")][:3] == expected[:3]
    assert len(main_text.blocks(f"<body><div class=post>{rest}</div><section id=related-posts><p>Other</section>")) == 1


@pytest.mark.parametrize("part, text", [
    ('<p>We <span class="search-hit">found</span> it', "We found it"), ('<pre>x <span class="token comment"># why</span></pre>', "x # why"),
    ('<blockquote class="reply">I disagree</blockquote>', "I disagree"), ('<div class="menu-item">Soup</div>', "Soup"),
    ('<div class="menu"><p>Soup, then fish</div>', "Soup, then fish"), ('<div class="share"><a href=x>Send</a></div>', ""),
    ('<div class="ad">Buy</div>', ""), ('<p class="advertisement">Buy', ""), ('<div class="comments"><p>Me too</div>', ""),
    ('<ul class="related-posts"><li><a href=x>More</a></ul>', ""), ('<div id="newsletter-signup">Join us</div>', ""), ('<span hidden>No</span>', "")])
def test_names_inside_an_article_say_less(part, text):
    found = main_text.blocks(f"<body><article>{STORY}</p>{part}</article>")
    assert "\n".join(b.text for b in found[2:]) == text


def test_a_host_keeps_the_paths_of_all_its_templates(spark):
    """Each template holds a story and a longer text on one of its pages, which only its host's votes tell apart."""
    page = "<body><section class='post {0}'><p>{1}</section><section class=x{0}><p>{2}</section>"
    name = lambda k: "t" + chr(97 + k // 10) + chr(97 + k % 10)
    rows = [(10 * k + n, f"http://h/{k}/{n}", page.format(name(k), "A story. " * (20 if n else 5), "Other. " * 9)) for k in range(100) for n in range(3)]
    got = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 300 and all(r.text.startswith("A story.") and "Other" not in r.text for r in got)


def test_main_text_of_hosts_with_two_templates(spark):
    usual = "<body><article><p>{}</article><div class=teasers><p>{}</div>"
    rarer = "<body><article><p>Short teaser</article><section class=story><p>{}</section>"
    long, short, other = "A long story. " * 30, "A short story. " * 3, "Read this too. " * 8
    pages = [usual.format(long, other)] * 8 + [usual.format(short, other)] * 2 + [rarer.format(long)] * 2
    rows = [(k, f"http://h/{k}", page) for k, page in enumerate(pages)]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: (short if k in (8, 9) else long).strip() for k in range(12)}


def test_secret_findings(spark):
    """Credentials and numbers here are made up."""
    rng = random.Random(2)
    real = [f'some words token = "{rng.getrandbits(160):040x}" more' for _ in range(40)]
    false = [f"call or pay {rng.randint(10**15, 10**16 - 1)} now" for _ in range(40)]
    rows = [(i, t, "en", "s", 0, "") for i, t in enumerate([*real, *false, None, "", "no finding"])]
    docs = spark.createDataFrame(rows, DOCS)
    features = secrets.with_features(secrets.findings(docs), secrets.dictionary(docs))
    labelled = features.withColumn("label", F.when(F.col("doc_id") < 40, 1.0).otherwise(0.0))
    model = secrets.fit(labelled.where("doc_id % 2 = 0"))
    held = secrets.judged(labelled.where("doc_id % 2 = 1"), model).collect()
    assert len(held) == 40 and sum(r.is_secret == (r.label == 1) for r in held) >= 38
    assert secrets.judged(features, None).where("is_secret").count() == 80


def test_any_value_assigned_to_a_credential_is_a_candidate(spark):
    """Credentials here are made up."""
    cases = {
        'password = "Summer2024"': ["Summer2024"], 'pwd="Tr0ub4dor&3", x': ["Tr0ub4dor&3"], "api_key: abcdefghijklmnopqrstuvwxyz\n": ["abcdefghijklmnopqrstuvwxyz"],
        '{"password": "p.w! @$", "user": "me"}': ["p.w! @$"], "{passwd: 'it\\'s'}": ["it\\'s"], "SECRET_KEY => x9": ["x9"],
        "?token=ab.c&page=2": ["ab.c"], "Password=a;b!;Server=db": ["a;b!"], 'password = ""': [], "secret:": [], 'token = "open': ["open"],
        'my_app2_production_password = "Summer2024"': ["Summer2024"], "author: me": [],
        "id 0123456789abcdef01 and pwd=é1 then 0123456789abcdef02==": ["0123456789abcdef01", "é1", "0123456789abcdef02=="],
    }
    docs = spark.createDataFrame([(k, text, "en", "s", 0, "") for k, text in enumerate(cases)], DOCS)
    rows = secrets.findings(docs).orderBy("doc_id", "place").collect()
    assert {text: [r.candidate for r in rows if r.doc_id == k] for k, text in enumerate(cases)} == cases
    assert [r.before for r in rows if r.candidate == "é1"] == [" and pwd="]


def test_credentials_without_an_assignment_are_candidates(spark):
    """Credentials here are made up."""
    cases = {"postgres://bob:hunter@db/x and http://host:80/a": ["hunter"], "curl -H 'Authorization: Bearer abcdefgh'": ["abcdefgh"],
             "Authorization: Basic Zm9vOmI=": ["Zm9vOmI="], "use Basic Zm9vOmJhcg== here": ["Zm9vOmJhcg=="],
             "-----BEGIN RSA PRIVATE KEY-----\nMIIabc\nDEF==\n-----END RSA PRIVATE KEY-----": ["MIIabc\nDEF=="]}
    docs = spark.createDataFrame([(k, text, "en", "s", 0, "") for k, text in enumerate(cases)], DOCS)
    rows = secrets.findings(docs).orderBy("doc_id", "place").collect()
    assert {text: [r.candidate for r in rows if r.doc_id == k] for k, text in enumerate(cases)} == cases


def test_forest_tells_planted_credentials_from_look_alikes_on_held_out_rows(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(300)]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(vocabulary, k=60)), "en", f"web{k % 3}", 0, "") for k in range(500)], DOCS)
    found = secrets.planted_features(docs, secrets.dictionary(docs))
    learn = F.xxhash64("before", "after") % 2 == 0
    held = secrets.judged(found.where(~learn), secrets.fit(found.where(learn))).select("label", "is_secret").collect()
    assert len(held) > 350 and sum(r.is_secret == (r.label == 1) for r in held) > 0.95 * len(held)
