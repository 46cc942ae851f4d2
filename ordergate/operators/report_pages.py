"""Render static HTML validation reports: one per file, plus a paginated index, most severe first."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions import grading
from ordergate.functions.logic import collect_in_order, named
from ordergate.functions.numbers import integer_divide
from ordergate.operators.ordering import rank_rows
from ordergate.sources.text_files import build_file_lines

FILES_PER_INDEX_PAGE = 500
HOME_PAGE = "index.html"

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"><title>%1$s</title>
<style>body{font-family:sans-serif}td,th{padding:.2em .8em;text-align:left}</style></head>
<body><h1>%1$s</h1>
%2$s
</body></html>"""
_VERDICT_TEMPLATE = "<p>Criticality <b>%s</b>: %s. Status: %s.</p>"
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def build_report_catalog(graded_df: DataFrame, results: DataFrame) -> DataFrame:
    """Return graded files with their expectation `results`, `report_page` and `index_page`.

    Report names use a hash of the file name, so links are URL-safe and stay stable as files are
    added. A file name that appears in several runs gets one report per `run_no`.
    """
    keys = [key for key in ("file_name", "run_no") if key in graded_df.columns]
    result = F.struct(
        "expectation", "column_name", "evaluated", "unexpected", "success"
    )
    file_results_df = results.groupBy(*keys).agg(
        *named(
            results=F.sort_array(F.collect_list(result)),
            expectations_met=F.count_if("success"),
            expectations_failed=F.count_if(~F.col("success")),
        )
    )
    files_df = graded_df.select(
        *keys, "status", "criticality", "rows_total", "rows_invalid"
    ).join(file_results_df, keys, "left")
    severity = F.array_position(F.lit(list(grading.GRADES)), F.col("criticality"))
    ranked_df, total = rank_rows(files_df.fillna(0), [severity, *keys])
    page_no = integer_divide(F.col("position") - 1, FILES_PER_INDEX_PAGE) + 1
    return ranked_df.withColumns(
        {
            "report_page": F.format_string(
                "report_%.32s.html", F.sha2(F.concat_ws("/", *keys), 256)
            ),
            "index_page": _index_page_name(page_no),
            "previous_page": F.when(page_no > 1, _index_page_name(page_no - 1)),
            "next_page": F.when(
                page_no * FILES_PER_INDEX_PAGE < total, _index_page_name(page_no + 1)
            ),
        }
    )


def render_index_pages(catalog_df: DataFrame) -> DataFrame:
    """Render the home page and index pages in the format expected by `write_files`."""
    return _index(catalog_df).unionByName(_render_home_page(catalog_df))


def render_file_pages(catalog_df: DataFrame) -> DataFrame:
    """Render each file's report for `write_files`. A report does not depend on other files."""

    def render_result_row(result: Column) -> Column:
        outcome = F.when(result["success"], "met").otherwise("<b>failed</b>")
        names = (_escape_html(result[name]) for name in ("expectation", "column_name"))
        return _html_row([*names, result["evaluated"], result["unexpected"], outcome])

    headers = ["Expectation", "Column", "Evaluated", "Unexpected", "Outcome"]
    summary = F.format_string(
        _VERDICT_TEMPLATE, "criticality", grading.issues_text(), "status"
    )
    return _render_page(
        catalog_df,
        F.col("report_page"),
        _escape_html(F.col("file_name")),
        summary,
        F.when(
            F.isnotnull("results"),
            _html_table(headers, F.transform("results", render_result_row)),
        ),
        _html_link(F.lit(HOME_PAGE), "Overview"),
    )


def _index(catalog_df: DataFrame) -> DataFrame:
    columns = {
        "File": _html_link(F.col("report_page"), _escape_html(F.col("file_name"))),
        "Criticality": F.col("criticality"),
        "Rows": F.col("rows_total"),
        "Invalid rows": F.col("rows_invalid"),
        "Failed expectations": F.col("expectations_failed"),
    }
    pages_df = catalog_df.groupBy("index_page", "previous_page", "next_page").agg(
        _sorted_html_table(columns).alias("files"),
        *named(first=F.min("position"), last=F.max("position")),
    )
    return _render_page(
        pages_df,
        F.col("index_page"),
        F.format_string("Files %d to %d", "first", "last"),
        _html_link(F.lit(HOME_PAGE), "Overview"),
        _html_link(F.col("previous_page"), "Previous"),
        _html_link(F.col("next_page"), "Next"),
        F.col("files"),
    )


def _render_home_page(catalog_df: DataFrame) -> DataFrame:
    grades_df = catalog_df.groupBy("criticality").agg(
        *named(
            position=F.min("position"),
            index_page=F.min_by("index_page", "position"),
            files=F.count("*"),
            rows_total=F.sum("rows_total"),
            rows_invalid=F.sum("rows_invalid"),
        )
    )
    columns = {
        "Criticality": _html_link(F.col("index_page"), F.col("criticality")),
        "Files": F.col("files"),
        "Rows": F.col("rows_total"),
        "Invalid rows": F.col("rows_invalid"),
    }
    overview_df = grades_df.agg(_sorted_html_table(columns).alias("grades"))
    return _render_page(
        overview_df, F.lit(HOME_PAGE), F.lit("Validation reports"), F.col("grades")
    )


def _index_page_name(page_no: Column) -> Column:
    return F.format_string("index_%04d.html", page_no)


def _render_page(
    rows: DataFrame, name: Column, title: Column, *blocks: Column
) -> DataFrame:
    html = F.format_string(_PAGE_TEMPLATE, title, F.concat_ws("\n", *blocks))
    return build_file_lines(rows, name=name, text=html)


def _escape_html(text: Column) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _html_link(href: Column, label: Column | str) -> Column:
    """Return an HTML link, or null if `href` is null."""
    return F.concat(F.lit('<a href="'), href, F.lit('">'), F.lit(label), F.lit("</a>"))


def _html_row(cells: Iterable[Column]) -> Column:
    cells_html = F.array_join(
        F.array(*(cell.cast("string") for cell in cells)), "</td><td>", ""
    )
    return F.concat(F.lit("<tr><td>"), cells_html, F.lit("</td></tr>"))


def _html_table(headers: Iterable[str], rows: Column) -> Column:
    header_html = "".join(f"<th>{title}</th>" for title in headers)
    return F.concat_ws(
        "\n", F.lit(f"<table><tr>{header_html}</tr>"), rows, F.lit("</table>")
    )


def _sorted_html_table(columns: Mapping[str, Column]) -> Column:
    """Aggregate a group's rows into an HTML table ordered by `position`."""
    return _html_table(
        columns, collect_in_order("position", _html_row(columns.values()))
    )
