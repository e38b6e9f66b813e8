"""Simple, unoptimized reference implementations used to verify the library's results."""

import math
import string
from collections import Counter

import numpy as np

NULL_MARKERS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


def _strip_line_tags(line):
    segments = []
    while "<" in line and ">" in line[line.index("<") :]:
        before, _, rest = line.partition("<")
        segments.append(before)
        line = rest.partition(">")[2]
    return " ".join([*segments, line])


def strip_html(text):
    text = "\n".join(map(_strip_line_tags, (text or "").split("\n")))
    for entity, character in zip(["nbsp", "amp", "lt", "gt", "quot", "#39"], " &<>\"'"):
        text = character.join(text.split(f"&{entity};"))
    return text


def _normalize_word(word, dropped):
    url_starts = [
        i for i in range(len(word)) if word[:-1].startswith(("http", "www"), i)
    ]
    word = word[: min(url_starts, default=len(word))]
    return (
        ""
        if "@" in word[1:-1]
        else "".join(c for c in word if not c.isdecimal() and c not in dropped)
    )


def normalize_words(text, dropped=string.punctuation):
    return [
        word
        for word in (_normalize_word(raw, dropped) for raw in (text or "").split())
        if word
    ]


def clean_words(text):
    return normalize_words(strip_html(text).lower())


def build_word_index(ordered_texts, max_words):
    counts = Counter(word for text in ordered_texts for word in clean_words(text))
    return {
        word: rank
        for rank, (word, _) in enumerate(counts.most_common()[: max_words - 2], 2)
    }


def sequence(text, word_index, max_len):
    return ([word_index.get(word, 1) for word in clean_words(text)] + [0] * max_len)[
        :max_len
    ]


def parse_csv_records(text):
    """Parse CSV text into records character by character. Return None if a quoted field is unterminated."""
    text, records, pos = text.removeprefix("\ufeff"), [], 0

    def newline_length():
        return next(
            (
                len(newline)
                for newline in ("\r\n", "\n")
                if text.startswith(newline, pos)
            ),
            0,
        )

    while pos < len(text):
        if newline_length():
            pos += newline_length()
            continue
        records.append([])
        while True:
            value = ""
            if text.startswith('"', pos):
                pos += 1
                while not text.startswith('"', pos) or text.startswith('""', pos):
                    if pos >= len(text):
                        return None
                    value += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
            while pos < len(text) and text[pos] != "," and not newline_length():
                value += text[pos]
                pos += 1
            records[-1].append(value)
            if not text.startswith(",", pos):
                break
            pos += 1
    return records


def parse_valid_reviews(text):
    """``record_no, review, sentiment`` of an upload; None if it is rejected whole."""
    records = parse_csv_records(text)
    if not records or not {"review", "sentiment"} <= set(records[0]):
        return None
    header = records[0]

    def get_field(record, name):
        value = (record + [""] * len(header))[header.index(name)]
        return None if value in NULL_MARKERS else value

    numbered_rows = enumerate(records[1:], 1)
    return [
        (i, get_field(row, "review"), get_field(row, "sentiment"))
        for i, row in numbered_rows
        if len(row) <= len(header)
    ]


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        1 + np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
    ) / 2


def logistic(x):
    return 1 / (1 + math.e**-x)


def lstm_outputs(inputs, tensors, name):
    h = c = np.zeros(len(tensors[f"{name}/recurrent"]))
    outputs = []
    for x in inputs:
        gates = (
            x @ tensors[f"{name}/kernel"]
            + h @ tensors[f"{name}/recurrent"]
            + tensors[f"{name}/bias"]
        )
        i, f, g, o = np.split(gates, 4)
        c = logistic(f) * c + logistic(i) * np.tanh(g)
        h = logistic(o) * np.tanh(c)
        outputs.append(h)
    return np.array(outputs)


def bidirectional_outputs(inputs, tensors, layer):
    """Return a layer's forward and backward LSTM outputs at each timestep."""
    backward = lstm_outputs(inputs[::-1], tensors, f"{layer}/backward")[::-1]
    return lstm_outputs(inputs, tensors, f"{layer}/forward"), backward


def attention_mean_pool(vectors):
    scores = vectors @ vectors.T
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return (weights / weights.sum(axis=1, keepdims=True) @ vectors).mean(axis=0)


def conv_max_pool(vectors, kernel, bias):
    def convolve_at(position):
        taps = enumerate(kernel, position - (len(kernel) - 1) // 2)
        return (
            sum(vectors[i] @ weights for i, weights in taps if 0 <= i < len(vectors))
            + bias
        )

    return np.maximum(
        [convolve_at(position) for position in range(len(vectors))], 0
    ).max(axis=0)


def dense_probability(features, tensors):
    hidden = np.maximum(
        features @ tensors["dense/kernel"][: len(features)] + tensors["dense/bias"], 0
    )
    return logistic(hidden @ tensors["output/kernel"] + tensors["output/bias"]).item()


def bilstm_probability(vectors, tensors):
    """Return the probability predicted by the two-layer bidirectional LSTM for one text's embeddings."""
    forward, backward = bidirectional_outputs(
        np.hstack(bidirectional_outputs(vectors, tensors, "rnn1")), tensors, "rnn2"
    )
    return dense_probability(np.concatenate([forward[-1], backward[0]]), tensors)
