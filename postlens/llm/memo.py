"""A size-bounded memoization cache for per-word results."""

from collections.abc import Callable

MAX_REMEMBERED = 650_000
MAX_CACHE_KEY_LENGTH = 32


class MemoCache(dict):
    """Memoizes a function's results for short keys. The whole cache is cleared when it is full."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key: str | bytes):
        value = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[key] = value
        return value
