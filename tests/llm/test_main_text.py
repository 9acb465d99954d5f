from skyledger.llm.main_text import PageReader, extract_main_text, main_text

# A page made up for this test, with everything an article page has around its text.
PAGE = """<!doctype html><html><head><title>Site | Tea</title><style>p{color:red}</style>
<script>var x = "<p>not text</p>";</script></head><body class="with-menu">
<header><h2>My site</h2><p>A long slogan that every page of this site repeats at the top of it.</p></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you, our reader.</div>
<div id="content"><h1>How to brew
   tea</h1><p>Boil fresh water &amp; warm the pot, then add <b>one spoon</b> of leaves for each cup.</p>
<div class="ad">Buy our kettle now, it is the best kettle that money can buy today!</div>
<p>Wait.</p><p>Pour the water over the leaves and let them steep for four minutes &#8211; no longer.</p>
<form><label>Your mail</label><input name="m"></form></div>
<section id="comments"><p>I tried this recipe yesterday and it was really very good, thank you so much!</p></section>
<aside><p>Other people also read this long list of articles about coffee and cocoa.</p></aside>
<footer><p>Copyright of the site and its owners, all rights reserved since long ago.</p></footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == (
        "How to brew tea\nBoil fresh water & warm the pot, then add one spoon of leaves for each cup.\nWait.\n"
        "Pour the water over the leaves and let them steep for four minutes – no longer.")


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<script>x") == ""
    assert main_text("just words") == "just words"
    assert main_text("<article><p>One two three four<p>five &amp; six seven</arti") == "One two three four\nfive & six seven"
    assert main_text('<div class="menu page"><p>All text of a page whose frame is named badly</p></div>') == \
        "All text of a page whose frame is named badly"
    deep = "<div>" * 3000 + "word " * 50_000 + "</div>" * 3000
    assert main_text(deep) == ("word " * 50_000).strip()


def test_elements_without_end_tags():
    article = "<article><p>One two three four five</p><p>six seven eight nine ten</p></article>"
    text = "One two three four five\nsix seven eight nine ten"
    for form in ("<select>" + "<option>Country" * 300 + "</select>", "<select>" + "<span>x" * 300 + "</select>",
                 "<dl>" + "<dt>a<dd>b" * 300 + "</dl>", "<table>" + "<tr><th>a<td>b" * 300 + "</table>"):
        assert main_text(f"<form>{form}</form>{article}") == text
    reader = PageReader()
    reader.feed("<table><thead><tr><th>a<tbody>" + "<tr><td>b<table><tr><td>c</table><td>d" * 3 + "<select><option>e<option>f")
    assert [e.tag for e in reader.open] == ["", "table", "tbody", "tr", "td", "select", "option"]


def test_whole_article_around_its_longest_part():
    long = "Many words of one long part of the article, which go on and on, line after line."
    items = [f"{i} {long}" for i in range(20)]
    inner = "<ul>" + "".join(f"<li>{x}" for x in items) + "</ul>"
    article = f"<h1>Title</h1><p>A short introduction.</p>{inner}<p>End.</p>"
    text = "\n".join(["Title", "A short introduction.", *items, "End."])
    for page in (f"<article>{article}</article>", f"<main><div>{article}</div></main>",
                 f"<main><p>Not this.</p><article><section>{article}</section></article></main>",
                 f"<article><h1>Title</h1><p>A short introduction.</p><article>{inner}</article><p>End.</p></article>"):
        assert main_text(f"<div><a>Home</a></div>{page}") == text
    sections = [long + " First.", *items, long + " Last."]
    page = f"<section><p>{sections[0]}</p></section><section>{inner}</section><section><p>{sections[-1]}</p></section>"
    assert main_text(f"<div><a>Home</a></div><div>{page}</div>") == "\n".join(sections)


def test_names_do_not_drop_most_of_the_page():
    lines = [f"{i} Many words of the article, which go on and on, line after line." for i in range(8)]
    body = "".join(f"<p>{x}</p>" for x in lines)
    advert = '<div class="ad"><p>Buy our kettle now, it is the best kettle that money can buy!</p></div>'
    for name in ("content has-sidebar", "post comments-open"):
        page = f'<h1>Title of the page</h1><div class="{name}">{body}{advert}</div>{advert}'
        assert main_text(page) == "\n".join(["Title of the page", *lines])
    comments = '<section id="comments">' + "<p>I tried this and it was really very good, thank you!</p>" * 12 + "</section>"
    assert main_text(f'<div class="with-menu"><article>{body}</article>{comments}</div>') == "\n".join(lines)
    assert main_text(f"{advert}<article><h1>Short</h1><p>News.</p></article>") == "Short\nNews."
    cards = "<article><p>Another story.</p></article>" * 2
    assert "\n".join(lines) in main_text(f'{cards}<div class="content has-sidebar">{body}</div>')


def test_headings_and_words_of_a_sentence_are_kept_whatever_their_names():
    lines = [f"{i} Many words of the article, which go on and on, line after line." for i in range(4)]
    page = (f'<p>{lines[0]}</p><h2 id="search">Search</h2><p>{lines[1]}</p><h2 id="share-of-voters">Share of voters</h2>'
            f'<p>{lines[2]}</p><p>The <span class="search">keyword</span> in text</p><p>{lines[3]}</p>')
    text = "\n".join([lines[0], "Search", lines[1], "Share of voters", lines[2], "The keyword in text", lines[3]])
    assert main_text(f"<article>{page}</article>") == text
    assert main_text(f"<main><h1>Title</h1><p>Not this.</p><article>{page}</article></main>") == "Title\n" + text
    assert main_text(f"<h1>Name of the site</h1><article>{page}</article>") == text
    other = "<article><h1>Another</h1><p>Short.</p></article>"
    assert main_text(f"<main>{other}<article>{page}</article></main>") == text


def test_table_keeps_every_row(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (3, "v", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    text = main_text(PAGE)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [
        (1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
