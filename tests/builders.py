"""Builders for small test input tables and files. All plants, codes and values are synthetic."""

import io
import json
import os
import zipfile
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from suntally.sources.schemas import INPUT_SCHEMAS

KYIV = ZoneInfo("Europe/Kyiv")
LONG_DAY = date(2023, 10, 29)
SHORT_DAY = date(2024, 3, 31)
DAY = date(2024, 3, 15)
REAL = "forecast_applied_corrected"
RAW = "forecast_applied_raw"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def days(start: date, count: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(count)]


def hourly_timestamps(*local_days: date) -> list[datetime]:
    """Return the mid-hour UTC timestamps of the given local days, computed without Spark."""
    timestamps = []
    for day in local_days:
        ts = datetime.combine(day, time(0, 30), KYIV).astimezone(timezone.utc)
        while ts.astimezone(KYIV).date() == day:
            timestamps.append(ts)
            ts += timedelta(hours=1)
    return timestamps


def decimals(numbers) -> list:
    return [None if number is None else Decimal(str(number)) for number in numbers]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def append_input_file(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Append a file to an input table atomically, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def site(site_id: int, name: str, **extra_fields) -> dict:
    return {"site_id": site_id, "site": name, **extra_fields}


def tariff(
    tariff_id: int, site_id: int, valid_from: date, valid_to: date, kopecks
) -> dict:
    validity = {"valid_from": valid_from, "valid_to": valid_to}
    return {
        "tariff_id": tariff_id,
        "site_id": site_id,
        **validity,
        "tariff_kop": decimals([kopecks])[0],
    }


def price_month(
    hours: list[datetime],
    dam: list,
    imsp: list,
    completed: bool = False,
    **extra_fields,
) -> dict:
    prices = {"dam": decimals(dam), "idm": decimals(dam), "imsp": decimals(imsp)}
    return {
        "month_start": _month_start(hours),
        "completed": completed,
        "timestamps_utc": hours,
        **prices,
        **extra_fields,
    }


def metered(site_id: int, hours: list[datetime], **yields: list) -> dict:
    """Build a monthly metering row from net yields per revision, passed as ``v1=[...]``."""
    row = {
        "site_id": site_id,
        "month_start": _month_start(hours),
        "completed": False,
        "timestamps_utc": hours,
    }
    for revision, net_kwh in yields.items():
        row[f"generation_{revision}"] = [kwh and max(kwh, 0) for kwh in net_kwh]
        row[f"consumption_{revision}"] = [kwh and max(-kwh, 0) for kwh in net_kwh]
    return row


def forecast(
    site_id: int, day: date, hourly_kwh: list, data_type: str = REAL, **extra_fields
) -> list[dict]:
    """Build one hourly forecast row per value, starting at the first hour of the day."""
    common_fields = {
        "site_id": site_id,
        "data_type": data_type,
        "local_date": day,
        **extra_fields,
    }
    hours = enumerate(zip(hourly_timestamps(day), decimals(hourly_kwh)), 1)
    return [
        {**common_fields, "hour_no": hour_no, "ts_utc": ts, "value_kwh": kwh}
        for hour_no, (ts, kwh) in hours
    ]


def update(
    site_id: int, day: date, version: int, hours: list | None, mwh: list | None
) -> dict:
    array_fields = {"timestamps_utc": hours, "energy_mwh": mwh and decimals(mwh)}
    return {
        "site_id": site_id,
        "local_date": day,
        "update_version": version,
        **array_fields,
    }


def vintage(
    vintage_id: int,
    issued: datetime,
    body: str | None,
    site_id: int = 1,
    from_date: date | None = None,
) -> dict:
    source_fields = {"supplier": "sunny", "file_name": f"{vintage_id}.csv"}
    time_fields = {"from_date": from_date or issued.date(), "issued_utc": issued}
    return {
        "vintage_id": vintage_id,
        "site_id": site_id,
        **source_fields,
        **time_fields,
        "body": body,
    }


def supplier_file(values: dict[datetime, object]) -> str:
    return "#comment\nDate;Time;PVOUT\n" + "".join(
        f"{ts:%d.%m.%Y;%H:%M};{kwh}\n" for ts, kwh in values.items()
    )


def device(
    device_id: int, name: str | None, w_code: str | None = "W1", station_id: int = 1
) -> dict:
    return {
        "device_id": device_id,
        "station_id": station_id,
        "w_code": w_code,
        "device_name": name,
    }


def sample(
    device_id: int, ts: datetime | None, kw: float | None, station_id: int = 1
) -> dict:
    received = (ts or utc("2024-04-01")) + timedelta(minutes=10)
    reading = {"time_metric": ts, "active_power_kw": kw, "received_utc": received}
    return {"station_id": station_id, "device_id": device_id, **reading}


def meter_point(
    point_id: int,
    serial: str,
    channel: int,
    valid_from: date,
    valid_to: date,
    site_id: int = 1,
) -> dict:
    validity = {"valid_from": valid_from, "valid_to": valid_to}
    return {
        "point_id": point_id,
        "parameter_number": channel,
        "serial_number": serial,
        "site_id": site_id,
        **validity,
    }


def request(
    request_id: int,
    name: str | None,
    start: str | None,
    end: str | None,
    **extra_fields,
) -> dict:
    interval = {
        "start_local": start and datetime.fromisoformat(start),
        "end_local": end and datetime.fromisoformat(end),
    }
    return {
        "request_id": request_id,
        "site": name,
        **interval,
        "correction_type": "factor",
        "is_valid": True,
        **extra_fields,
    }


def landed_file(
    file_id: int, folder: str, name: str, content, modified: datetime | None = None
) -> dict:
    """Build a landed file row from text, a dict of sheets by name, or XLSX bytes. By default, higher ids are newer."""
    modified = modified or utc("2024-04-01") + timedelta(minutes=file_id)
    row = {
        "file_id": file_id,
        "folder": folder,
        "file_name": name,
        "modified_utc": modified,
    }
    if isinstance(content, dict):
        return row | {
            "sheets": [
                {"sheet": sheet, "grid": grid} for sheet, grid in content.items()
            ]
        }
    return row | {"xlsx" if isinstance(content, bytes) else "body": content}


def meter_file(
    file_id: int, day: date, readings: list[tuple], modified: datetime | None = None
) -> dict:
    lines = [f"({code}):{total}:{f'{total}:' * 50}" for code, total in readings]
    body = "\r\n".join(["((//METER:0000:0:++", *lines, "==))"])
    return landed_file(file_id, "meter", f"meter{day:%d%m%y}050000.txt", body, modified)


def telemetry_file(
    file_id: int,
    device_id: int,
    readings: dict[datetime, float | None],
    day: date = DAY,
) -> dict:
    """Build a monitoring service response file for a device at station 1."""
    records = [
        {"time_metric": f"{ts:%Y-%m-%dT%H:%M:%S}", "Active power, kW": kw}
        for ts, kw in readings.items()
    ]
    return landed_file(
        file_id, "telemetry", f"1_{device_id}_{day:%Y%m%d}.json", json.dumps(records)
    )


def write_inbox_file(inbox: Path, file: dict) -> None:
    """Write a landed file to the inbox directory atomically, via a hidden temporary file."""
    grids = {sheet["sheet"]: sheet["grid"] for sheet in file.get("sheets", [])}
    temp_path = inbox / file["folder"] / ".incoming"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(
        workbook(grids) if grids else file.get("xlsx") or file["body"].encode()
    )
    os.utime(temp_path, (file["modified_utc"].timestamp(),) * 2)
    temp_path.replace(temp_path.with_name(file["file_name"]))


def metering_csv(
    file_id: int,
    name: str,
    lines: list[tuple[date, str]],
    modified: datetime | None = None,
) -> dict:
    body = "Period;a;b;c;d;e;f\n" + "".join(
        f"{day:%d.%m.%Y} 00:00 - 01:00;{readings}\n" for day, readings in lines
    )
    return landed_file(
        file_id, f"metering_csv/{lines[0][0]:%Y-%m}", f"{name}_x.csv", body, modified
    )


def hub_file(
    file_id: int, revision: int, local_days: list[date], rows: list[list], modified=None
) -> dict:
    """Build a metering hub file. Each row is a label followed by its hourly cells."""
    header = [
        "code",
        "name",
        "source",
        "sum",
        *(
            f"{ts.astimezone(KYIV):%d.%m.%Y %H}:00"
            for ts in hourly_timestamps(*local_days)
        ),
    ]
    grid = [header, *([label, "", "", "", *cells] for label, *cells in rows)]
    return landed_file(
        file_id, f"metering_hub/v{revision}", "hub.xlsx", {"Sheet1": grid}, modified
    )


def market_file(
    file_id: int,
    month: date,
    dam: list[list],
    idm: list[list] | None = None,
    modified=None,
) -> dict:
    """Build a market price file. Each grid has one row per day, starting on the first of the month."""
    grids = {"Ціна_РДН": dam, "Ціна_ВДР": dam if idm is None else idm}
    sheets = {
        name: [["title"], [], ["Day", "1"], *(["label", *row] for row in grid)]
        for name, grid in grids.items()
    }
    return landed_file(
        file_id, "market_prices", f"prices_{month:%m.%Y}.xlsx", sheets, modified
    )


def imbalance_file(
    file_id: int,
    month: date,
    prices: dict[date, list],
    modified: datetime | None = None,
) -> dict:
    rows = [
        [None if n else str(day), "00:00", price]
        for day, cells in prices.items()
        for n, price in enumerate(cells)
    ]
    grid = [["Date", "Hour", "Price"], [], ["1", "2", "3"], *rows]
    return landed_file(
        file_id,
        "imbalance_prices",
        f"imbalance_{month:%m.%Y}.xlsx",
        {"Sheet1": grid},
        modified,
    )


def workbook(sheets: dict[str, list[list]], inline: bool = False) -> bytes:
    """Build an ``.xlsx`` file from rows of text, numbers and dates. ``None`` cells are omitted."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_no: int, cells: list) -> str:
        return f'<row r="{row_no}">{"".join(render_cell(f"{_column_letters(n)}{row_no}", v) for n, v in enumerate(cells, 1))}</row>'

    sheet_xml = {
        name: "".join(render_row(*numbered_row) for numbered_row in enumerate(grid, 1))
        for name, grid in sheets.items()
    }
    return workbook_from_xml(
        sheet_xml, "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    )


def workbook_from_xml(sheet_xml: dict[str, str], shared_strings: str = "") -> bytes:
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = [
        ("worksheet", f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>")
        for rows in sheet_xml.values()
    ]
    parts.append(("sharedStrings", f"<sst {xmlns}>{shared_strings}</sst>"))
    parts.append(
        (
            "styles",
            f'<styleSheet {xmlns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>'
        for n, name in enumerate(sheet_xml)
    )
    relationships = "".join(
        f'<Relationship Id="r{n}" Type="{rel_ns}/{kind}" Target="part{n}.xml"/>'
        for n, (kind, _) in enumerate(parts)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="{rel_ns}"><sheets>{sheets}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        for part_no, (_, text) in enumerate(parts):
            archive.writestr(f"xl/part{part_no}.xml", text)
    return buffer.getvalue()


def _column_letters(col_no: int) -> str:
    return (
        _column_letters((col_no - 1) // 26) + chr(ord("A") + (col_no - 1) % 26)
        if col_no
        else ""
    )


def _month_start(hours: list[datetime]) -> date:
    return next(filter(None, hours)).astimezone(KYIV).date().replace(day=1)
