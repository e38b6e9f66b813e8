"""Edge-case test data for the standard tables. All texts, addresses and records are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "NA",
    "Good <b>good</b> film &amp;lt; bad &amp;nbsp; plot",
    "a<b\nc>d and a<b\rc>d <unclosed",
    "Awwww see HTTP://films.example/x or www now http",
    "mail someone@mail.example, @you me@ a@httpx",
    "İyi ΟΔΟΣ Σ “ÉTÉ” a\xa0b\x1cc\u3000d ٣ x² 😀😀ing 😀😀😀ing",
    "The the, THE don't well-made kindness attention actions class really used",
    'quotes " and "" and \\ , commas\r\nand lines\r',
    "x" * 5_000 + "@" + " " + "<" * 2_000,
    " ".join(f"w{'abc'[i % 3] * (1 + i % 7)}" for i in range(450)),
    "good " * 200,
    "bad " * 201,
    "123 !!!",
]
EDGE_CASE_LABELS = [
    "positive",
    "negative",
    "positive",
    "negative",
    None,
    "",
    "Positive",
    "negative",
    "positive ",
]


def _scores():
    rng = random.Random(5)
    rows = [
        (1, rng.choice(["val", "test"]), rng.randint(0, 1), round(rng.random(), 2))
        for _ in range(300)
    ]
    rows += [
        (1, "test", label, p)
        for label, p in [
            (None, 0.5),
            (-1, 0.5),
            (1, None),
            (1, nan),
            (0, 1.5),
            (0, -0.1),
        ]
    ]
    rows += [(2, "test", i % 2, 0.5) for i in range(6)] + [
        (2, "val", 1, p) for p in (0.0, 0.3, 1.0)
    ]
    rows += [
        (3, split, int(p < 0.5), p)
        for split in ("val", "test")
        for p in (0.1, 0.2, 0.3, 0.7, 0.8, 0.9)
    ]
    rows += [
        (4, "test", 0, 0.05),
        (4, "val", 1, nan),
        (5, "val", 0, 0.95),
        (5, "val", 0, 0.11),
    ]
    rows += [(6, "test", rng.randint(0, 1), 1 - rng.random() * 1e-4) for _ in range(60)]
    return [
        (i, run, rng.randrange(45), split, label, p, NOON)
        for i, (run, split, label, p) in enumerate(rows)
    ]


def _epoch_logs():
    val_losses = {
        1: [0.5, 0.4, 0.41, 0.42, 0.43, 0.44, 0.45, 0.1, 0.2],
        2: [None] * 3,
        3: [nan, inf, None, nan, nan, 0.3],
        4: [0.5, 0.49995, 0.49992, 0.49988, 0.49987, 0.49986, 0.49985, 0.6],
        99: [0.3, 0.3, None, 0.3],
    }
    rows = [
        (
            run,
            epoch * (2 if run == 4 else 1),
            1 / epoch,
            0.7,
            loss,
            loss and 0.9 - loss / 2,
            0.001 if run < 4 else None,
        )
        for run, losses in val_losses.items()
        for epoch, loss in enumerate(losses, 1)
    ]
    rows.append((99, 1, nan, 0.5, 0.9, 0.1, inf))
    entries = [(entry_id, *row, NOON) for entry_id, row in enumerate(rows)]
    return entries + entries[:4]


_CONFIGS = [
    None,
    '{"epochs": 3, "test_size": 0.25, "other": [1]}',
    "{}",
    '{"max_len": 1}',
    '{"max_words": 5.0, "val_size": 1, "batch_size": null}',
    '{"epochs": "3", "max_len": 0, "embedding_dim": 2147483648}',
    '{"epochs": 3',
    "[]",
]

TABLES = {
    "reviews": [
        (
            i,
            [7, 7, None, 8][i % 4],
            EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            EDGE_CASE_LABELS[i % len(EDGE_CASE_LABELS)],
        )
        for i in range(40)
    ]
    + [
        (-(2**63), 7, "first word", "neutral"),
        (2**63 - 1, 7, "final word", "positive"),
        (50, 9, None, "textless"),
    ],
    "incoming_texts": [
        (i, i % 3 or None, NOON + timedelta(hours=7 * i) if i % 5 else None, NOON, text)
        for i, text in 2 * list(enumerate(EDGE_CASE_TEXTS))
    ],
    "model_scores": _scores(),
    "training_runs": [
        (
            run,
            min(run, 6) // 3,
            ["lstm", "cnn", "LSTM"][run % 3],
            config,
            70,
            10,
            "2025-03-09 02:30:00",
            end,
            seconds,
        )
        for run, (config, end, seconds) in enumerate(
            zip(
                _CONFIGS,
                [None, "", "2025-02-30 01:00:00", "2025-03-09 23:59:59"] * 2,
                [60.0, None, 7.5, 1.0] * 2,
            ),
            1,
        )
    ],
    "epoch_logs": _epoch_logs(),
    "metric_files": [
        (save_id, run, NOON, metrics_json)
        for save_id, (run, metrics_json) in enumerate(
            [
                (1, '{"f1_score": 0.9, "accuracy": 0.9}'),
                (
                    1,
                    '{"f1_score": 0.5, "roc_auc": NaN, "recall": "0.5", "precision": null, "threshold": 1}',
                ),
                (1, '{"f1_score": 0.99'),
                (2, '{"f1_score": 0.5, "accuracy": true, "nested": {"recall": 1}}'),
                (3, "{}"),
                (4, '{"F1": 0.7, "pr_auc": 1e-3}'),
                (5, ""),
                (6, '{"f1_score": 0.2}'),
                (77, '{"f1_score": 1.0}'),
            ]
        )
    ],
    "stop_words": [
        ("the",),
        ("the",),
        ("don't",),
        ("Good",),
        ("bad ",),
        ("οδος",),
        ("waaa",),
    ],
    "saved_vocabulary": {
        "<OOV>": 1,
        "good": 2,
        "bad": 3,
        "the": 9_999,
        "film": 10_000,
        "plot": 0,
        "don't": 4,
    }.items(),
    "token_vectors": [
        (i, [((i + 3) * (d + 1) % 17 - 8) / 8 for d in range(128)])
        for i in (0, 1, 2, 9_999, 10_000)
    ],
}
