import random

from crashlens.llm.page_text import extract_main_text, page_blocks


def page(i, body, extra="", tail="</body></html>"):
    """A made-up page with the usual furniture around ``body``."""
    menu = "".join(f'<li><a href="/{k}">menu{i}{k}</a></li>' for k in range(4))
    return (
        f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        f'<header><h1>The Site</h1></header><nav><ul>{menu}</ul></nav><!-- <p>no</p> --><div class="ad">Buy {i}</div>{extra}'
        f"{body}<footer>&copy; site {i}{tail}"
    )


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.main_text for r in extract_main_text(df).collect()}


def test_declared_articles(spark):
    rows, want = [], {}
    for i in range(12):
        words = " ".join(f"w{random.Random(i * 99 + k).randrange(500)}" for k in range(40))
        body = (
            f'<article><h1>Head {i}</h1><p><b>{words} &amp;&nbsp;&lt;x&gt; caf&eacute;\n  end.<br><p>Same line everywhere.</p>'
            f'<aside>Read this too</aside><form>Your mail</form></article><section id="comments"><article>nice {i}</article></section>'
        )
        rows.append((i, f"http://a.example/{i}", page(i, body, tail="" if i % 3 else "</body></html>")))
        want[i] = f"Head {i} {words} & <x> café end. Same line everywhere."
    assert texts(spark, rows) == want


def test_slots_without_declared_article(spark):
    rows, want = [], {}
    for i in range(12):
        story = " ".join(f"s{i}x{k}" for k in range(60))
        body = f'<div class="page"><div class="top">Welcome to our site</div><div class="body"><p>{story}</p><p>All rights kept</p></div></div>'
        rows.append((i, f"https://b.example:8080/{i}?q", page(i, body, '<div class="cookie-notice">We use cookies</div>')))
        want[i] = story
    assert texts(spark, rows) == want


def test_names_only_propose_furniture(spark):
    story = " ".join(f"s{k}" for k in range(60))
    bodies = [
        (f'<article class="post category-social-media"><p>{story}</p></article>', story),
        (f'<div class="content with-sidebar"><p>{story}</p></div><div class="sidebar">Our offers</div>', story),
        (f'<div class="content sidebar-right"><p>{story}</p></div>', story),
        (f'<form id="page"><p>{story}</p></form>', story),
        (f'<article><p>{story}</p><section id="related-work"><p>Others did it.</p></section><div class="share-buttons">Tell all</div></article>', f"{story} Others did it."),
        (f'<article><p>{story}</p></article><div class="related"><article>A teaser</article></div>', story),
        (f'<div class="ad">{story}</div><article>Short news</article>', "Short news"),
    ]
    rows = [(i, f"http://e{i}.example/", page(i, body)) for i, (body, _) in enumerate(bodies)]
    assert texts(spark, rows) == {i: want for i, (_, want) in enumerate(bodies)}


def test_copies_and_like_openings_are_no_template(spark):
    rows, want = [], {}
    opening = " ".join(f"o{k}" for k in range(150))
    for i in range(16):
        n = max(i, 8)
        parts = [f"{opening} first{n}", f"{opening} second{n}", f"third{n}"]
        body = '<div class="top">Welcome to our site</div><div class="body">' + "".join(f"<p>{p}</p>" for p in parts) + "</div>"
        rows.append((i, f"http://f.example/{i}", page(i, body)))
        want[i] = " ".join(parts)
    assert texts(spark, rows) == want


def test_text_beside_the_usual_place_stays(spark):
    rows, want = [], {}
    for i in range(12):
        story, rest = (" ".join(f"{x}{i}x{k}" for k in range(40)) for x in "sr")
        body = f"<article><p>{story}</p></article><section><p>{rest}</p></section>"
        if i == 7:
            body = f'<article></article><div class="special"><p>{story}</p><p>{rest}</p></div>'
        rows.append((i, f"http://g.example/{i}", page(i, body)))
        want[i] = f"{story} {rest}"
    assert texts(spark, rows) == want


def test_odd_pages(spark):
    rows = [(1, None, None), (2, None, ""), (3, "x", "plain &am text\n here"), (4, "http://c.example", "<p>one<p>two <i>th</i>ree"), (4, "http://c.example", "<p>one<p>two <i>th</i>ree")]
    rows += [(5, "http://d.example", '<a title="unclosed>text<p>more'), (6, "http://d.example", "<a " * 50_000)]
    got = texts(spark, rows)
    assert (got[1], got[2], got[3], got[4]) == ("", "", "plain &am text here", "one two three")
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert extract_main_text(df.withColumnRenamed("page_id", "main_text"), id_col="main_text", output="t").count() == 7
    assert extract_main_text(df.limit(0)).count() == 0


def test_unclosed_widgets_end_before_the_article():
    before, after = "<p>Before it.</p>", "<p>After it.</p><p>The end.</p>"
    for widget in ("<button>", "<select><option>", "<object data='x'>", "<svg/>", "<svg width='1' />", "<button/>"):
        for later in ("", "<button>Send</button><svg><text>Logo</text></svg>"):
            blocks, _ = page_blocks(f"<body><article>{before}{widget}{after}{later}</article></body>")
            assert " ".join(b.text for b in blocks) == "Before it. After it. The end.", widget
    blocks, _ = page_blocks("<p>One <button class='x'><b>Share</b></button> two <select><option>A<option>B</select>three.</p>")
    assert " ".join(b.text for b in blocks) == "One two three."
