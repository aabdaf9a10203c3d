"""Naive reference implementations of the library's file and page parsing, used as test oracles."""

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from decimal import Decimal
from html.parser import HTMLParser
from urllib.parse import unquote
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pyarrow.parquet as pq

from cartorio.model.layouts import GROUPS, layout_of
from cartorio.model.tables import RAW_RECORDS
from tests.support import make_arrow_table, make_record_rows


def group_and_number(file_name: str) -> tuple[str, int | None]:
    stem = file_name.removesuffix(".zip")
    prefix = stem.rstrip("0123456789")
    if prefix != stem and prefix in ("Empresas", "Estabelecimentos", "Socios"):
        return prefix, int(stem[len(prefix) :])
    return stem, None


def split_records(text: str) -> list[str]:
    """Split CSV text into records one character at a time. Assumes valid quoting."""
    records, current, state = [], "", "field start"
    for character in text:
        if character == "\n" and state != "quoted":
            records.append(current.removesuffix("\r"))
            current, state = "", "field start"
            continue
        current += character
        if state == "quoted":
            state = "after quote" if character == '"' else state
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            state = "field start" if character == ";" else "plain"
    return records + ([current] if current else [])


def parse_record(text: str | None, num_fields: int) -> tuple[str, list | None]:
    """Parse a CSV record and return its parse status and field values."""
    if not text or text.isspace():
        return "blank", None
    values, remaining = [], text + ";"
    while remaining:
        if not remaining.startswith('"'):
            value, _, remaining = remaining.partition(";")
        elif quoted := re.match(r'"((?:[^"]|"")*+)";', remaining):
            value = quoted[1].replace('""', '"')
            remaining = remaining[quoted.end() :]
        else:
            return "bad_quoting", None
        values.append(value or None)
    if len(values) > num_fields:
        return "too_long", None
    return "ok" if len(values) == num_fields else "short", values + [None] * (
        num_fields - len(values)
    )


def unpack(archive: dict) -> tuple[str | None, list[tuple[str, bytes]]]:
    """Extract an archive, returning ``(None, members)`` on success or ``(reason, [])`` on failure."""
    if archive["download_status"] == "failed":
        return "download_failed", []
    if archive["content"] is None:
        return "missing", []
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        return None, [
            (member.filename, zip_file.read(member)) for member in zip_file.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", []


def lists_members(content: bytes | None) -> bool:
    return zipfile.is_zipfile(io.BytesIO(content)) and bool(
        zipfile.ZipFile(io.BytesIO(content)).infolist()
    )


def is_convertible(archive: dict) -> bool:
    return (
        bool(unpack(archive)[1]) and group_and_number(archive["file_name"])[0] in GROUPS
    )


def parsed_archive(archive: dict) -> Iterator[tuple[str, str, list | None]]:
    """Yield the member name, parse status and fields of each record in a convertible archive."""
    num_fields = len(layout_of(group_and_number(archive["file_name"])[0]).fields)
    for member, data in unpack(archive)[1]:
        for text in split_records(data.decode("latin-1")):
            yield member, *parse_record(text, num_fields)


def archived_records(archives: Iterable[dict]) -> pa.Table:
    """Return the records of all convertible archives as a table with the ``RAW_RECORDS`` schema."""
    files = [
        (
            archive["snapshot_date"],
            archive["file_name"],
            [
                text
                for _, data in unpack(archive)[1]
                for text in split_records(data.decode("latin-1"))
            ],
        )
        for archive in filter(is_convertible, archives)
    ]
    return make_arrow_table(RAW_RECORDS, make_record_rows(*files))


def read_artifact(file: dict) -> tuple[list[str], list[dict]] | None:
    """Return the column names and rows of a processed file, or None if it is unreadable."""
    try:
        if file["file_format"] == "parquet":
            table = pq.read_table(io.BytesIO(file["content"]))
            return table.column_names, table.to_pylist()
        reader = csv.DictReader(io.StringIO(file["content"].decode(), newline=""))
        return (reader.fieldnames, list(reader)) if file["content"] else None
    except ValueError:
        return None


def folder_date(folder: str | None) -> date | None:
    try:
        return date.fromisoformat(f"{folder}-01"[:10])
    except ValueError:
        return None


def dated_folders(page: dict) -> list[str]:
    if page["source"] == "webdav":
        names = [name for name, _, _ in _webdav_entries(page["body"])]
    else:
        names = [
            _last_segment(href)
            for kind, href in _HtmlTokenizer(page["body"]).found
            if kind == "a"
        ]
    return sorted({name for name in names if re.fullmatch(r"\d{4}(-\d\d){1,2}", name)})


def resolve_snapshot(
    folders: list[str], requested: str | None
) -> tuple[str, str | None]:
    label = (requested or "").strip().rstrip("/")
    matches_by_rule = {
        "latest": [] if requested else folders,
        "exact": [folder for folder in folders if folder == label],
        "month_of_day": [
            folder
            for folder in folders
            if re.fullmatch(rf"{folder}-\d\d", label) and len(folder) == 7
        ],
        "latest_in_month": [
            folder for folder in folders if folder[:-3] == label and len(folder) == 10
        ],
    }
    candidates = (
        (rule, max(matches)) for rule, matches in matches_by_rule.items() if matches
    )
    return next(candidates, ("not_found" if folders else "no_folders", None))


def manifest(page: dict) -> list[tuple]:
    """Return a manifest row for each ZIP file in a directory listing."""
    entries = (
        _webdav_entries(page["body"])
        if page["source"] == "webdav"
        else _html_entries(page["body"])
    )
    return [
        (
            page["page_id"],
            name,
            f"{page['url'].rstrip('/')}/{name}",
            *group_and_number(name),
            size,
            _parse_timestamp(mtime),
        )
        for name, size, mtime in entries
        if name.endswith(".zip")
    ]


def _last_segment(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _parse_timestamp(text: str) -> datetime | None:
    text = text.strip()
    try:
        if text.endswith("GMT"):
            return datetime.strptime(text[5:-4], "%d %b %Y %H:%M:%S")
        return (
            datetime.fromisoformat(text)
            if len(text) == len("2026-04-15 10:30")
            else None
        )
    except ValueError:
        return None


def _size(text: str) -> int | None:
    match = re.fullmatch(r"(\d+\.?\d*) *([kmg]?)", text.strip().lower())
    return match and int(Decimal(match[1]) * 1024 ** " kmg".index(match[2] or " "))


def _webdav_entries(body: str | None) -> Iterator[tuple]:
    def find_text(parents: list, name: str) -> str:
        elements = [
            element
            for parent in parents[:1]
            for element in parent.getElementsByTagNameNS("DAV:", name)
        ]
        return "".join(
            node.data for element in elements[:1] for node in element.childNodes
        )

    try:
        document = minidom.parseString(body or "")
    except ExpatError:
        return
    for response in document.getElementsByTagNameNS("DAV:", "response"):
        properties = response.getElementsByTagNameNS("DAV:", "prop")
        size = find_text(properties, "getcontentlength").strip()
        name = unquote(_last_segment(find_text([response], "href")))
        yield name, int(size) if size.isdigit() else None, find_text(
            properties, "getlastmodified"
        )


class _HtmlTokenizer(HTMLParser):
    """Tokenize HTML into a flat list of start tags (with their href), end tags and text nodes."""

    def __init__(self, body: str | None):
        super().__init__()
        self.found = []
        self.feed(body or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.found.append((tag, dict(attrs).get("href") or ""))

    def handle_endtag(self, tag):
        self.found.append((f"/{tag}", ""))

    def handle_data(self, data):
        self.found.append(("text", data))


def _tokens_within_tag(tokens: list, tag: str) -> list[list]:
    kinds = [kind for kind, _ in tokens] + [f"/{tag}"]
    return [
        tokens[i + 1 : kinds.index(f"/{tag}", i)]
        for i, kind in enumerate(kinds)
        if kind == tag
    ]


def _text(tokens: list) -> str:
    return "".join(value for kind, value in tokens if kind == "text")


def _html_entries(body: str | None) -> list[tuple]:
    tokens = _HtmlTokenizer(body).found
    pre_entries = []
    table_entries = []
    for block in _tokens_within_tag(tokens, "pre")[:1]:
        for i, (kind, href) in enumerate(block):
            if kind == "a" and href.endswith(".zip"):
                line = _text(block[block.index(("/a", ""), i) :]).partition("\n")[0]
                sizes = re.findall(r"(?i)[\d.]+ *[kmg]", line)
                timestamps = re.findall(r"[\d-]{10} \d\d:\d\d", line)
                pre_entries.append(
                    (
                        _last_segment(href),
                        _size("".join(sizes[:1])),
                        "".join(timestamps[:1]),
                    )
                )
    for cells in (
        _tokens_within_tag(row, "td") for row in _tokens_within_tag(tokens, "tr")
    ):
        links = (
            [href for kind, href in cells[1] if kind == "a"] if len(cells) >= 4 else []
        )
        if links and links[0].endswith(".zip"):
            table_entries.append(
                (_last_segment(links[0]), _size(_text(cells[3])), _text(cells[2]))
            )
    return pre_entries or table_entries
