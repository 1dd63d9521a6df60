"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each query's SQL is a ``.sql`` file named after the query, beside the code
that implements it; files starting with ``_`` are shared pieces. The SQL
reads the input tables as views under their table names. Directives in
leading comment lines compose the files:

* ``-- with: a, b`` puts the named files first as common table expressions
  (their own ``with`` lists are followed too);
* ``-- include: a`` in a body is replaced by the text of ``a``;
* ``-- same as: a`` makes the file equal to query ``a``; a following
  ``-- then:`` body can select from ``a``'s rows under the name ``report``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def sql_files(*roots: Path) -> dict[str, Path]:
    roots = roots or (PACKAGE_DIR,)
    found: dict[str, Path] = {}
    for root in roots:
        for path in sorted(root.rglob("*.sql")):
            found[path.stem] = path
    return found


class _Composer:
    def __init__(self, files: dict[str, Path]):
        self.files = files
        self.texts = {name: path.read_text() for name, path in files.items()}

    def _directive(self, name: str, key: str) -> str | None:
        for line in self.texts[name].splitlines():
            m = re.match(rf"--\s*{key}:\s*(.*)$", line.strip())
            if m:
                return m.group(1).strip()
        return None

    def _deps(self, name: str) -> list[str]:
        listed = self._directive(name, "with")
        return [d.strip() for d in listed.split(",") if d.strip()] if listed else []

    def _body(self, name: str) -> str:
        lines = self.texts[name].splitlines()
        if any(l.strip().startswith("-- then:") for l in lines):
            idx = next(i for i, l in enumerate(lines) if l.strip().startswith("-- then:"))
            lines = lines[idx + 1:]
        out = []
        for line in lines:
            inc = re.match(r"\s*--\s*include:\s*(\S+)\s*$", line)
            if inc:
                out.append(self._body(inc.group(1)))
            elif re.match(r"\s*--\s*(with|same as):", line):
                continue
            else:
                out.append(line)
        return "\n".join(out).strip()

    def _ordered_deps(self, name: str, seen: list[str]) -> list[str]:
        for dep in self._deps(name):
            if dep not in seen:
                self._ordered_deps(dep, seen)
                seen.append(dep)
        return seen

    def build(self, name: str) -> str:
        same = self._directive(name, "same as")
        if same:
            base = self.build(same)
            has_then = any(l.strip().startswith("-- then:") for l in self.texts[name].splitlines())
            return f"WITH report AS (\n{base}\n)\n{self._body(name)}" if has_then else base
        ctes = [f"{dep} AS (\n{self._body(dep)}\n)" for dep in self._ordered_deps(name, [])]
        body = "\n".join(l for l in self._body(name).splitlines() if not l.strip().startswith("--")).strip()
        if not ctes:
            return body
        if re.match(r"(?is)^with\s", body):
            return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
        return "WITH " + ",\n".join(ctes) + "\n" + body


def oracle_queries(*roots: Path) -> dict[str, str]:
    """Query name to DuckDB SQL, for every non-shared ``.sql`` file under the roots."""
    files = sql_files(PACKAGE_DIR, *roots)
    composer = _Composer(files)
    return {name: composer.build(name) for name in files if not name.startswith("_")}
