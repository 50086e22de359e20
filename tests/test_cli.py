"""The command-line runner lists and runs analyses."""

import subprocess
import sys


def test_cli_lists_analyses():
    out = subprocess.run(
        [sys.executable, "-m", "leadflow", "--list"], capture_output=True, text=True, timeout=300, check=True
    ).stdout
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"funnel_summary", "stage_transitions", "analysis_report_run", "cleaned_leads"} <= names


def test_cli_runs_an_analysis(data_root):
    out = subprocess.run(
        [sys.executable, "-m", "leadflow", "total_leads", f"{data_root}/sf0.001", "--master", "local[2]"],
        capture_output=True, text=True, timeout=600, check=True,
    ).stdout
    assert "total_leads" in out
