from silverline.llm.main_text import main_text

SCHEMA = "page_id long, url string, html string, text string, row int, path int"
# Pages made up for this test: each with the text that is to be found.
PROSE = "A long paragraph of plain prose, with commas, and more than one sentence. It goes on for a while."
PAGES = [
    ("<html><body><nav><ul><li>Home</li></ul></nav><article><h1>T &amp; U</h1><p>One\n  two<br>three</p><p>x</p></article><footer>F</footer></body></html>", "T & U\nOne two three\nx"),
    ("<article><p><b>Unclosed<p>next</article><p>outside", "Unclosed\nnext"),
    (f"<body><div id=header>Site</div><div class=post><h2>Title</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div><div class='sidebar left'><p>{PROSE}</p></div><div>(c) us</div></body>",
     f"Title\n{PROSE}\nShort.\n{PROSE}"),
    ("<main><script>var a = '<p>no</p>';</script><style>p{}</style><form><p>Name</p></form><p>yes</p><div class='comments'><p>first!</p></div></main>", "yes"),
    ("<article><p>a</p><article class='comment'><p>reader</p></article><aside>b</aside><p>c &lt;d&gt; &#233;", "a\nc <d> é"),
    (None, ""), ("", ""), ("<<<>>><p", ""), ("<div>" * 3000 + "deep", "deep"), ("<article>" + "<p>w</p>" * 20_000 + "</article>", "\n".join("w" * 20_000)),
]


def test_pages_give_their_main_text(spark):
    rows = [(i, f"u{i}", html, "x", 1, 2) for i, (html, _) in enumerate(PAGES)]
    rows += [(0, "u0", PAGES[0][0], None, None, None), (None, None, PAGES[0][0], None, None, None)]
    got = main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text.strip("<>") == PAGES[r.page_id or 0][1], r.page_id


def text_of(spark, html):
    return main_text(spark.createDataFrame([(1, "u", html, "", 0, 0)], SCHEMA)).first().text


def test_short_parts_of_an_article_stay(spark):
    prose = "Made-up prose, " * 26 + "it ends. Here."
    items = "".join(f"<li>item {i} of a short list</li>" for i in range(6))
    html = f"<body><div>Site</div><div><h1>Title</h1><p>{prose}</p><ul>{items}</ul><table><tr><td>1</td><td>2</td></tr></table><blockquote><p>So.</p></blockquote><p>{prose}</p></div><div>Us</div></body>"
    assert text_of(spark, html).split("\n") == ["Title", prose, *(f"item {i} of a short list" for i in range(6)), "1", "2", "So.", prose]


def test_a_teaser_is_not_the_article(spark):
    prose = "Made-up prose, " * 26 + "it ends. Here."
    for teaser in ("Read this next.", "Read this next: a teaser of some eighty characters, made up as well. Go on."):
        html = f"<body><div><h1>Title</h1><p>{prose}</p><p>{prose}</p></div><div><article><p>{teaser}</p></article></div></body>"
        assert text_of(spark, html) == f"Title\n{prose}\n{prose}"


def test_wrappers_do_not_hide_the_content(spark):
    prose = "Made-up prose, " * 26 + "it ends. Here."
    inner = f"<h1>Title</h1><p>{prose}</p><section id='related-work'><p>Others.</p></section><div class='site-footer'>Us</div>"
    menu, kept = "<nav><a>Home</a></nav><div class='sidebar'><p>Aside, too.</p></div>", f"Title\n{prose}\nOthers."
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<div class='page no-sidebar'>", "</div>"), ("<form id='aspnetForm'>", "</form>"), ("<div class='widget'>", "</div>"), ("<nav>", "")):
        assert text_of(spark, f"<body>{start}{menu}<article>{inner}</article>{end}</body>") == kept, start
        if start != "<nav>":
            assert text_of(spark, f"<body>{start}{menu}<div>{inner}</div>{end}</body>") == kept, start
    assert text_of(spark, "<body><nav><a>Home</a></nav><form><p>Name</p></form></body>") == ""


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0
