"""Web pages made up here whose markup has misled the search for their article."""

import pytest

from trafficlens.llm.pages import main_text

ARTICLE = ("The river rose by two metres overnight, and the lower town was cut off until noon.",
           "Boats carried bread and water to the houses, while the school stayed closed all day.")
BODY = "<h1>Flood in the lower town</h1>" + "".join(f"<p>{p}</p>" for p in ARTICLE)
TEXT = "\n".join(("Flood in the lower town", *ARTICLE))
MENU = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>'


@pytest.mark.parametrize("script", [
    "for(i=0;i<n;i++)f(i);", "if (a<b) c()", "x = '<p>not shown</p>'; if (a</b/.test(c)) d()", "<!-- if (a<b) -->",
])
def test_comparisons_in_scripts_hide_nothing(script):
    assert main_text(f"<html><head><script>{script}</script></head><body>{MENU}{BODY}<SCRIPT>{script}</SCRIPT ></body></html>") == TEXT


def test_a_form_around_the_page_is_no_form_to_drop():
    assert main_text(f'<body><form id="page" action="/"><input type="hidden">{MENU}<div>{BODY}</div></form></body>') == TEXT


def test_forms_within_a_page_go():
    form = '<form action="/letter"><p>Get our letter with all the news of the week, every Friday.</p><input name="mail"><button>Send</button></form>'
    assert main_text(f"<body>{MENU}<div>{BODY}{form}</div></body>") == TEXT
    assert main_text(f"<body>{form}{MENU}<article>{BODY}</article>{form}</body>") == TEXT


@pytest.mark.parametrize("names", ["has-sidebar", "widget-area", "single with-comments-open no-banner"])
def test_names_that_describe_the_page_condemn_nothing(names):
    assert main_text(f'<html class="{names}"><body class="{names}">{MENU}{BODY}</body></html>') == TEXT


def test_a_wrapper_may_say_that_it_has_a_sidebar():
    page = f'<body><div class="layout has-sidebar"><div>{BODY}</div><div class="sidebar"><p>Read more stories like this one in our archive.</p></div></div></body>'
    assert main_text(page) == TEXT
