"""Pages whose names or inner elements could mislead the choice of the main text; all are made up for the test."""

import pytest

from hygrolake.llm import main_text

ARTICLE = (
    "<article><h1>Title</h1><p>See <a href=/x>the long report</a> for more. It says <b>a</b> <i>lot</i>.</p>"
    "<p>Another paragraph of text follows here, and ends.</p></article>"
)
TEXT = "Title\n\nSee the long report for more. It says a lot.\n\nAnother paragraph of text follows here, and ends."
MENU = "<nav><a href=/>Home</a> <a href=/a>About</a></nav>"


@pytest.fixture(scope="module")
def model():
    return main_text.learn_model()


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body>{MENU}{ARTICLE}</body>", TEXT),
        (f'<body class="single-post has-sidebar">{MENU}{ARTICLE}</body>', TEXT),
        (f'<body>{MENU}<div class="header-fixed">{ARTICLE}</div></body>', TEXT),
        (
            '<article><h1>Prices</h1><p class="share-price">The share price fell by two percent today.</p><p>More text about it here.</p></article>',
            "Prices\n\nThe share price fell by two percent today.\n\nMore text about it here.",
        ),
        (
            f"<header class=site-header><h1>Site</h1>{MENU}</header><article><header><h1>Title</h1></header><p>Text of the article is here. It ends.</p></article>",
            "Title\n\nText of the article is here. It ends.",
        ),
        (MENU, ""),
        ("", ""),
    ],
)
def test_article_stays_whole(model, page, text):
    assert main_text.main_texts([page], model) == [text]
