"""Small made-up pages with labelled text blocks, from which the block classifier learns.

A block that starts with + belongs to the main text, all others don't. W, S and L
stand for a few words, a sentence and a long paragraph.
"""

import re

_FILL = {
    "W": "some plain words",
    "S": "this sentence says one thing and then it comes to an end.",
    "L": "a long paragraph goes on for a while and keeps adding detail to what was said. " * 5,
}
_MENU = "<ul><li><a href=/a>W</a></li><li><a href=/b>W</a></li><li><a href=/c>about</a></li></ul>"

_PAGES = (
    # An article element, with notes and adverts around and inside it.
    f"<nav>{_MENU}</nav><div class=ad>S</div><article><h1>+W</h1><p>+S</p><p>+L</p><p>+L</p><p>+yes</p></article><footer>S</footer>",
    "<header>W</header><div class='cookie-notice'>L</div><article><h1>+S</h1><p>+L</p><div class=ad>S</div><p>+S</p>"
    "<section class=comments><p>L</p><p>S</p><p>yes</p></section></article><aside><p>L</p></aside><footer>L</footer>",
    f"<p>S</p><article><p>+yes</p><p>+<a href=/x>W</a></p><p>+L <a href=/y>W</a></p><nav>{_MENU}</nav></article><p>L</p><p>W</p>",
    "<div>L</div><main><h2>+W</h2><ul><li>+W</li><li>+<a href=/z>S</a></li></ul><form>W S</form><p>+S</p></main><div>S</div>",
    "<article><h1>+W</h1><p>+yes</p></article><footer>W</footer><div>S</div>",
    "<p>L</p><article><p>+L</p><p>+yes</p><p>+W</p><p>+yes</p><p>+S</p><p>+yes</p><p>+L</p><p>+yes</p></article><p>L</p>",
    # No article element: length and links have to tell.
    f"<div>{_MENU}</div><h1>+S</h1><p>+L</p><p>+L</p><p>+S</p><p>+L</p><div><a href=/p>W</a> <a href=/q>W</a></div><div>W</div>",
    f"<div>{_MENU}</div><div>+L</div><div>+S</div><div>+L</div><div class=sidebar>L</div><div class=footer>S</div>",
    f"<div class=menu>{_MENU}</div><p>+L <a href=/r>W</a></p><p>+L</p><div><a href=/s>S</a></div><div>{_MENU}</div>",
    "<div><a href=/t>W</a></div><p>+L</p><div><a href=/u>W</a></div>",
    f"<p>+L</p><p>+L</p><div>{_MENU}</div><div>W</div>",
    f"<div>W</div><div>{_MENU}</div><div>W</div><p>+L</p>",
    "<header>S</header><p>+S</p><p>+L</p><form>S</form><div id=comments><p>L</p><p>L</p></div><footer>S</footer>",
)


def labelled_pages() -> list[str]:
    """The pages as HTML, with the words filled in and the labels still at the blocks' starts."""
    return [re.sub(r"\b[WSL]\b", lambda stand_in: _FILL[stand_in[0]], page) for page in _PAGES]
