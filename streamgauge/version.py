"""Library version and a fingerprint of its code, for keying restart points."""

from __future__ import annotations

import hashlib
from functools import lru_cache
from pathlib import Path

__version__ = "0.1.0"


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A short hash of the library's source files.

    Restart points and stream state are only reusable by the code that wrote
    them: a changed operator must not resume from stages computed the old way.
    """
    h = hashlib.sha1(__version__.encode())
    root = Path(__file__).resolve().parent
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]
