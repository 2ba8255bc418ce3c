"""Generator for a small synthetic fleet dataset that is dense in edge cases.

Values are drawn from narrow ranges, so ties, exact boundaries, overlaps, cycles, nulls and
duplicates are common. The data is heavily skewed towards one job and one database.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from fleetledger.plans.defaults import AS_OF, RESTORE_TARGET
from fleetledger.schemas import SENT
from tests import builders

SERVERS = ["hub", "R&D\\<1>", "Hub", "lost"]
GUIDS = ["aa-01", "bb-02", "cc-03", "dd-04", "ee-05", "ff-06", "ab-07", "cd-08"]
TEXTS = [
    "",
    " ",
    "it's 'x' 12",
    'a "b", c\\',
    "<&>\r\nline 2",
    "&amp; Größe 😀",
    "é" * 130,
    "n 7 ",
]
LSN_BASE = 10**24
PURGED_INSTANCE = 5


def write_edge_case_fleet(output_dir: Path, seed: int) -> str:
    """Write all fleet tables to ``output_dir`` and return its path."""
    generator = _FleetGenerator(seed)
    jobs = generator.jobs()
    history = generator.history()
    headers = generator.headers()
    return builders.write_tables(
        output_dir,
        servers=[
            builders.server_row("hub", "D:\\it's\\", "D:\\IT'S\\"),
            builders.server_row("R&D\\<1>", "/data", None),
            builders.server_row("Hub", "", "/log/"),
        ],
        job_categories=[
            {
                "server_name": server,
                "category_id": category_id,
                "category_name": generator.maybe_text(),
            }
            for server in SERVERS
            for category_id in range(2)
        ],
        job_snapshot=generator.with_copies(generator.snapshot(SERVERS[:3])),
        job_snapshot_archive=generator.with_copies(generator.archive()),
        run_history=generator.with_copies(history),
        jobs=jobs,
        failures=generator.failures(jobs, history),
        backup_headers=generator.with_copies(headers),
        backup_files=generator.with_copies(generator.files(headers)),
    )


class _FleetGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.05) -> object:
        return None if self.random() < null_rate else value

    def maybe_text(self) -> str | None:
        return self.maybe(self.choice(TEXTS))

    def any_case(self, guid: str) -> str:
        return self.choice([guid, guid.upper()])

    def mostly_first(self, options: list) -> object:
        return options[0] if self.random() < 0.5 else self.choice(options)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(with_duplicates)
        return with_duplicates

    def time(self) -> datetime:
        """Return a random timestamp on or near a ten-minute, hour, day or week boundary."""
        days = self.choice([0, 1, 1, 1, 2, 3, 7, 8, 14, 15, 30, 31])
        minutes = self.choice([0, 0, 10, 30, 60, 70, 100, 120, 150, 180, 720, -10, -60])
        return AS_OF + timedelta(
            days=-days, minutes=minutes, seconds=self.choice([0, 0, 0, 1, -1, 5])
        )

    def fraction(self) -> timedelta:
        return timedelta(microseconds=self.choice([0, 0, 0, 0, 1, 400_000, 999_999]))

    def edit_time(self) -> datetime:
        return self.choice(
            [builders.LONG_AGO, AS_OF - timedelta(days=8), AS_OF - timedelta(days=1)]
        )

    def snapshot(self, servers: list[str]) -> list[dict]:
        return [
            builders.snapshot_row(
                self.any_case(guid),
                server_name=server,
                job_name=self.choices(TEXTS[:3], [8, 1, 1])[0],
                date_modified=self.edit_time() + self.fraction(),
                enabled=self.random() < 0.85,
                category_id=self.choices([None, 0, 1, 2], [8, 1, 1, 1])[0],
            )
            for server in servers
            for guid in GUIDS
            if self.random() < 0.85
        ]

    def archive(self) -> list[dict]:
        return [
            {**row, "snapshot_at": AS_OF - timedelta(days=days)}
            for days in (29, 15, 14, 8, 7, 3, 2, 1)
            for row in self.snapshot(self.sample(SERVERS, 3))
        ]

    def jobs(self) -> list[dict]:
        keys = [
            (server, guid)
            for server in SERVERS
            for guid in GUIDS
            if self.random() < 0.8
        ]
        recipient_lists = [
            None,
            None,
            "",
            " ; ",
            "A@x.example; a@x.example ;b@x.example",
            "b@x.example",
        ]
        return [
            builders.job_row(
                3 * i + 1,
                self.any_case(guid),
                server_name=server,
                job_name=self.choice(TEXTS),
                job_last_modified_datetime=self.edit_time(),
                job_category_name=self.choice(TEXTS[:3]),
                job_alert_send_email=self.choice(recipient_lists),
                is_enabled=self.random() < 0.7,
                is_deleted=self.random() < 0.2,
            )
            for i, (server, guid) in enumerate(keys)
        ]

    def history(self) -> list[dict]:
        rows = []
        for i in range(1500):
            seconds = self.choice(
                [0, 0, 1, 4, 5, 6, 20, 60, 600, 3600, 3601, 86400, 200_000, -1, -90]
            )
            if not rows or self.random() < 0.4:
                server = self.mostly_first(SERVERS)
                guid = self.mostly_first(GUIDS[:-1])
                end = self.time() + timedelta(seconds=self.choice([0, seconds]))
            start = end - timedelta(
                seconds=seconds + self.choice([0, 0, 0, 0, 2, -2, 6])
            )
            delay = timedelta(
                seconds=self.choice([0, 0, 600, 86400, 86401, -3600, -86400 * 400])
            )
            row = builders.history_row(
                i * 97,
                self.any_case(guid),
                step=self.choice([0, 0, 0, 0, 1, 1, 2, 3, -1]),
                status=self.choice([0, 0, 0, 1, 1, 1, 2, 3, 4]),
                start=start,
                seconds=seconds,
                server_name=server,
                step_name=self.maybe_text(),
                message=self.maybe_text(),
                sql_severity=self.maybe(16, 0.02),
                sql_message_id=self.maybe(self.choice([0, 51, 52]), 0.02),
                retries_attempted=self.maybe(self.randrange(3), 0.02),
                collected_at=start
                + timedelta(seconds=seconds)
                + delay
                + self.fraction(),
            )
            if self.random() < 0.08:
                row.update([self.choice(_EDGE_CASE_TIMES)])
            rows.append(row)
        return rows

    def failures(self, jobs: list[dict], history: list[dict]) -> list[dict]:
        failed_ids_by_server = {server: [PURGED_INSTANCE] for server in SERVERS}
        for row in history:
            if row["run_status"] == 0:
                failed_ids_by_server[row["server_name"]].append(row["instance_id"])
        rows = []
        for i in range(600):
            job = self.mostly_first(jobs)
            end = self.time() + self.fraction()
            duration = (
                timedelta(seconds=self.choice([0, 1, 600, 3600, 90_000, -5]))
                + self.fraction()
            )
            rows.append(
                builders.failure_row(
                    2 * i + 5,
                    job["job_id"],
                    end,
                    server_name=job["server_name"],
                    instance_id=self.choice(failed_ids_by_server[job["server_name"]]),
                    job_start_time=end - duration,
                    job_failure_step_number=self.randrange(4),
                    job_failure_step_name=self.choice(TEXTS),
                    job_failure_message=self.mostly_first(TEXTS),
                    job_step_failure_message=self.choice(TEXTS),
                    job_step_message_id=self.choice([-1, 0, 51, 52]),
                    **{SENT: self.random() < 0.6},
                )
            )
        return rows

    def headers(self) -> list[dict]:
        headers_by_key = {}
        for i in range(420):
            backup_type = self.choice([1, 1, 2, 2, 2, 2, 2, 5, 4, None])
            lsn_offset = self.randrange(120 if backup_type == 2 else 25)
            near_target = RESTORE_TARGET + timedelta(hours=lsn_offset - 105)
            finish = (
                near_target if self.random() < 0.8 and backup_type == 2 else self.time()
            )
            finish += self.fraction()
            fork = self.randrange(150)
            attributes = {
                "backup_set_guid": self.maybe(self.any_case(f"e{i * 7919 % 1000:03d}")),
                "backup_type": backup_type,
                "source_server": self.maybe(self.mostly_first(SERVERS)),
                "backup_start_date": self.maybe(
                    finish
                    - timedelta(seconds=self.choice([0, 1, 600, 3600, 200_000, -5]))
                    - self.fraction()
                ),
                "backup_finish_date": self.maybe(finish),
                "backup_size": self.maybe(
                    Decimal(self.choice([0, 5, 10**19 + self.randrange(9)]))
                ),
                "compressed_backup_size": self.maybe(self.choice([0, 3, 2**62]), 0.3),
                "first_lsn": self.maybe(Decimal(LSN_BASE + lsn_offset), 0.02),
                "last_lsn": self.maybe(
                    Decimal(LSN_BASE + lsn_offset + self.randrange(-1, 12)), 0.02
                ),
                "differential_base_guid": self.maybe(
                    self.any_case(self.last_full(headers_by_key))
                ),
                "recovery_model": self.choice(
                    ["FULL", "SIMPLE", "BULK-LOGGED", "full", None]
                ),
                "is_copy_only": self.choice([False, False, True, None]),
                "recovery_fork_id": self.maybe(self.any_case(f"f{fork:03d}")),
                "first_recovery_fork_id": self.maybe(
                    self.any_case(
                        f"f{fork + self.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2, -3]):03d}"
                    )
                ),
                "encryptor_thumbprint": self.choice(
                    [None, None, b"", b"\x00\xab", b"\xff"]
                ),
            }
            database = self.maybe(self.mostly_first(["shop", "Shop", "a]b'c "]))
            server = self.mostly_first(SERVERS)
            for suffix in self.choices(_BACKUP_SUFFIXES, [12, 2, 1, 1, 1])[0]:
                row = builders.header_row(
                    f"/it's/{self.randrange(300)}{suffix}",
                    database,
                    self.choice([1, 1, 1, 2]),
                    server_name=server,
                    is_damaged=self.choices([False, None, True], [20, 4, 1])[0],
                    **attributes,
                )
                headers_by_key[server, row["backup_path"], row["set_position"]] = row
        return list(headers_by_key.values())

    def last_full(self, headers_by_key: dict) -> str:
        """Return the GUID of the skewed database's latest full backup as of the restore target."""
        full_backups = [
            (row["backup_finish_date"], row["backup_set_guid"].lower())
            for row in headers_by_key.values()
            if (row["server_name"], row["database_name"], row["backup_type"])
            == ("hub", "shop", 1)
            and row["backup_set_guid"]
            and (row["backup_finish_date"] or AS_OF) <= RESTORE_TARGET
        ]
        return max(full_backups, default=(None, "none"))[1]

    def files(self, headers: list[dict]) -> list[dict]:
        backup_keys = sorted(
            {(row["server_name"], row["backup_path"]) for row in headers}
        )
        return [
            builders.file_row(
                path,
                file_id,
                self.maybe(
                    self.choice(["db", "DB", "it's", "Ärger.ndf", "😀" * 700]), 0.03
                ),
                self.choice(["D", "D", "L", "l", "S", None]),
                server_name=server,
                size_bytes=self.maybe(Decimal(self.choice([0, 8, 9 * 10**19])), 0.2),
                tde_thumbprint=self.choice([None, None, None, b"\xff", b"\x01"]),
            )
            for server, path in [*backup_keys, ("hub", "/orphan_1of2.bak")]
            for file_id in self.sample(range(1, 6), self.randrange(5))
        ]


_BACKUP_SUFFIXES = [
    [".bak"],
    ["_1of2.bak", "_2OF2.BAK"],
    ["_1of3.trn"],
    ["_1of100.bak"],
    ["_1of2.bak\n"],
]
_EDGE_CASE_TIMES = [
    ("run_date", None),
    ("run_date", 0),
    ("run_date", 20240230),
    ("run_date", 17521231),
    ("run_date", 17530101),
    ("run_date", 20240310),
    ("run_date", 20990101),
    ("run_time", None),
    ("run_time", -1),
    ("run_time", 9999),
    ("run_time", 235960),
    ("run_duration", None),
    ("run_duration", 9999),
]
