import pytest

URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a?b=c://d",
    "https://example.com/EN/",
    "https://a.b.example.com/en/#x",
    "https://notexample.com/en/",
    "https://example.com:80/en/",
    "https://example.com?/en/",
    "ftp://É.net/es/\nx",
    "https://x.net/fr",
    "https://x.org/" + "é1/" * 20_000,
]
