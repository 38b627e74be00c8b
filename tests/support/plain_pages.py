"""Pure-Python reference implementation of link discovery, using regular expressions instead of an HTML parser."""

from __future__ import annotations

import html
import re

from tests.support.plain_archives import strip

# Generic URI syntax from RFC 3986, appendix B. Each capture group includes its delimiter.
_URL_PATTERN = re.compile(
    r"([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def _remove_dot_segments(path: str) -> str:
    output = ""
    while path:
        if dot_segment := re.match(r"/(\.\.?)(/|$)", path):
            path = "/" + path[dot_segment.end() :]
            output = output.rpartition("/")[0] if dot_segment[1] == ".." else output
        else:
            segment = re.match("/?[^/]*", path)[0]
            output = output + segment
            path = path[len(segment) :]
    return output


def target(base_url: str | None, href: str) -> str | None:
    """Resolve ``href`` against ``base_url`` according to RFC 3986, section 5.2."""
    if re.match("https?://", href):
        return href
    if not re.match("https?://", base_url or ""):
        return None
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url
    ).groups("")
    scheme, host, path, query, fragment = _URL_PATTERN.fullmatch(href).groups("")
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if not path.startswith("/"):
            path = f"{base_path.rpartition('/')[0]}/{path}"
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def path_name(url: str) -> str:
    return _URL_PATTERN.fullmatch(url)[3].rstrip("/").rpartition("/")[2]


def anchors(page: dict) -> list[tuple[str, str, str | None]]:
    """Return the href, first direct text node and resolved URL of each link."""
    source = re.sub(
        r"(?is)<!--.*?(-->|$)|<script>.*?(</script>|$)", "", page["html"] or ""
    )
    links = []
    for attributes, inner_html in re.findall(
        r"""(?is)<a(\s(?:"[^"]*"|'[^']*'|[^>"'])*)>(.*?)(?:</a>|$)""", source
    ):
        if href_match := re.search(
            r"""(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""", attributes
        ):
            href = strip("".join(href_match.groups("")).replace("&amp;", "&"))
            text_nodes = [
                text
                for text in re.split(r"<\w+>.*?(?:</\w+>|$)|</?\w+$", inner_html)
                if text
            ]
            links.append(
                (
                    href,
                    html.unescape(text_nodes[0]) if text_nodes else "",
                    target(page["url"], href),
                )
            )
    return links


def file_urls(page: dict) -> list[str]:
    extension = "." + (page["file_type"] or "zip").removeprefix(".")
    urls = set(
        re.findall(rf'(?i)https?://[^\s<>"]+{re.escape(extension)}', page["html"] or "")
    )
    for href, text, url in anchors(page):
        is_download_link = (
            "download" in text.lower() and extension.lower() in url.lower()
        )
        if (
            url.lower().endswith(extension.lower())
            or extension in href
            or is_download_link
        ):
            urls.add(url)
    return sorted(urls)


def extract_zip_urls(page: dict) -> list[str]:
    return sorted(
        {url for href, _, url in anchors(page) if href.lower().endswith(".zip")}
    )
