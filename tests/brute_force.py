"""Naive Python reference implementations of the ingest rules, used to verify the Spark jobs."""

import hashlib
import io
import math
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from decimal import Decimal, InvalidOperation
from itertools import groupby
from operator import itemgetter

from lotledger.schemas import SALE_COLUMNS
from tests.samples import DEFAULT_LINE_FIELDS

PARSE_ERRORS = ["bad_encoding", "short_record", "bad_number"]
AMOUNT_COLUMNS = ["land_area_sqm", "sale_price"]
DATETIME_COLUMNS = ["processed_datetime", "contract_date", "settlement_date"]


def is_digits(text: str) -> bool:
    return text.isascii() and text.isdecimal()


def number(text: str) -> Decimal | None:
    if text.lower() in {
        sign + word for sign in ("", "+", "-") for word in ("inf", "infinity")
    }:
        return Decimal(text)
    if not set(text.strip(" \t\n\r\v\f")) <= set("0123456789+-.eE"):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    return value if math.isfinite(value) else None


def overflows_int64(text: str) -> bool:
    value = number(text)
    return value is not None and (
        value.is_infinite() or not -(2**63) <= round(value) < 2**63
    )


def parse_datetime(text: str, with_clock: bool) -> datetime | None:
    tokens = text.split()
    if text != text.strip() or len(tokens) != 1 + with_clock:
        return None
    date_text = tokens[0]
    time_parts = tokens[1].split(":") if with_clock else ["0", "0"]
    for day_offset in (6, 5):
        parts = [date_text[4:day_offset], date_text[day_offset:], *time_parts]
        if (
            len(time_parts) == 2
            and is_digits(date_text[:4])
            and all(is_digits(part) and len(part) <= 2 for part in parts)
        ):
            try:
                return datetime(int(date_text[:4]), *map(int, parts))
            except ValueError:
                continue
    return None


def ledger_value(name: str, text: str) -> object:
    if name in DATETIME_COLUMNS:
        timestamp = parse_datetime(text, name == "processed_datetime")
        return (
            timestamp
            if timestamp
            and datetime(1989, 12, 31) <= timestamp <= datetime(2262, 4, 11)
            else None
        )
    if name in AMOUNT_COLUMNS:
        return (
            None
            if number(text) is None or overflows_int64(text)
            else round(number(text))
        )
    text = text.strip()
    overrides = {
        "property_id": text,
        "property_description": text.upper(),
        "postcode": text if is_digits(text) else None,
    }
    return overrides.get(name, text or None)


def lenient_value(name: str, text: str) -> object:
    if name in DATETIME_COLUMNS:
        timestamp = parse_datetime(text, name == "processed_datetime")
        return (
            timestamp
            if timestamp and datetime(1677, 9, 22) <= timestamp < datetime(2262, 4, 12)
            else None
        )
    if name in (*AMOUNT_COLUMNS, "property_id"):
        return None if number(text) is None else float(number(text))
    return {
        "building_name": text or None,
        "property_description": text.strip().upper(),
    }.get(name, text)


class ParsedLine:
    """A single line, parsed and validated independently of the rest of its file."""

    def __init__(self, raw: bytes):
        text = raw.decode(errors="replace")
        self.raw = raw
        self.fields = dict(zip(DEFAULT_LINE_FIELDS, text.strip().split(";")))
        self.is_sale = self.fields["record_type"] == "B"
        self.description = self.fields.get("property_description", "").strip().upper()
        self.kept = self.is_sale and self.description in ("RESIDENCE", "VACANT LAND")
        error_flags = [
            text.encode() != raw,
            self.is_sale and len(self.fields) < len(DEFAULT_LINE_FIELDS),
            self.kept
            and any(overflows_int64(self.fields[name]) for name in AMOUNT_COLUMNS),
        ]
        self.fault = next(
            (error for error, has_error in zip(PARSE_ERRORS, error_flags) if has_error),
            None,
        )

    def values(self, convert=ledger_value) -> dict:
        return {name: convert(name, self.fields[name]) for name in SALE_COLUMNS}


def parse_lines(file: dict) -> list[ParsedLine]:
    return [
        ParsedLine(raw)
        for raw in file["content"].removeprefix(b"\xef\xbb\xbf").splitlines()
    ]


def status(file: dict, fatal_errors: Iterable[str] = PARSE_ERRORS) -> str:
    line_errors = {line.fault for line in parse_lines(file)}
    default_status = "ok" if any(line.kept for line in parse_lines(file)) else "empty"
    return next(
        (error for error in fatal_errors if error in line_errors), default_status
    )


def record_files(files: Iterable[dict]) -> list[dict]:
    return [file for file in files if file["path"][-4:].upper() == ".DAT"]


def gathered(files: Iterable[dict]) -> list[dict]:
    sorted_files = sorted(record_files(files), key=itemgetter("path", "file_id"))
    return list(
        {
            (file["archive_year"], file["path"].rpartition("/")[2]): file
            for file in sorted_files
        }.values()
    )


def parse_files(
    files: Iterable[dict],
    convert=ledger_value,
    fatal_errors: Iterable[str] = PARSE_ERRORS,
) -> list[dict]:
    return [
        {
            "file_id": file["file_id"],
            "archive_year": file["archive_year"],
            **line.values(convert),
        }
        for file in files
        if status(file, fatal_errors) == "ok"
        for line in parse_lines(file)
        if line.kept
    ]


def compute_row_key(sale: dict) -> str:
    key_values = itemgetter(
        "property_id", "contract_date", "settlement_date", "sale_price", "postcode"
    )(sale)
    return hashlib.md5(
        "".join(str(value) for value in key_values if value is not None).encode()
    ).hexdigest()


def merge_into_ledger(ledger: list[dict], sales: Iterable[dict]) -> list[dict]:
    """Return the ledger after merging sales one archive year at a time, skipping existing keys."""
    get_year = itemgetter("archive_year")
    for _, batch in groupby(sorted(sales, key=get_year), get_year):
        existing_keys = {row["unique_row_id"] for row in ledger}
        ledger = ledger + [
            {**sale, "unique_row_id": compute_row_key(sale)}
            for sale in batch
            if compute_row_key(sale) not in existing_keys
        ]
    return ledger


def _walk_archive(content: bytes, depth: int) -> Iterator[tuple[str, int, bytes]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    for entry in archive.infolist():
        name = entry.filename
        if name[-4:].upper() == ".ZIP":
            yield from (
                (f"{name[:-4]}/{path}", *rest)
                for path, *rest in _walk_archive(archive.read(entry), depth + 1)
            )
        elif not name.endswith("/"):
            yield name, depth, archive.read(entry)


def list_archive_entries(archive: dict) -> list[tuple[str, int, bytes]] | None:
    """Return the path, nesting depth and content of each file in an archive, or None if it is corrupt."""
    try:
        return list(_walk_archive(archive["content"], 1))
    except zipfile.BadZipFile:
        return None


def parse_archived_sales(archives: Iterable[dict]) -> list[dict]:
    files = [
        {
            **archive,
            "file_id": (archive["archive_id"], index),
            "path": path,
            "content": data,
        }
        for archive in archives
        for index, (path, _, data) in enumerate(list_archive_entries(archive) or [])
    ]
    return parse_files(gathered(files))
