"""The signal catalog: maps each CAN frame to its signals and their bit positions.

A payload is represented as a 64-bit word whose bit ``k`` is bit ``k % 8`` of byte ``k // 8``. The
catalog converts each signal's position into shifts and masks on that word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import collect_bounded, create_small_dataframe

# The catalog is broadcast. Its size depends on the product, not on fleet size or data volume.
MAX_SIGNALS = 50_000

_FLOAT_EXPONENT_MASK = 0x7F80_0000
_FLOAT_MAGNITUDE_MASK = 0x7FFF_FFFF

_SIGNAL_TABLE_SCHEMA = """
    frame_id bigint NOT NULL, signal_no int NOT NULL, signal_name string NOT NULL,
    selector_bits bigint NOT NULL, selected bigint NOT NULL,
    is_big boolean NOT NULL, bits_above int NOT NULL, bits_unused int NOT NULL,
    is_signed boolean NOT NULL, is_float boolean NOT NULL,
    value_factor double NOT NULL, value_offset double NOT NULL, choices map<bigint, string>
"""
_FRAME_TABLE_SCHEMA = """
    frame_id bigint NOT NULL, frame_bytes int NOT NULL, is_kept boolean NOT NULL,
    plain_bits bigint NOT NULL,
    special_fields array<struct<
        selector_bits: bigint, selected: bigint,
        bits: bigint, magnitude: bigint, exponent: bigint, aliases: map<bigint, bigint>
    >>
"""


@dataclass(frozen=True)
class Signal:
    """One row of the catalog table. A signal with a ``selector_name`` is multiplexed: it is present
    only when that signal in the same frame has the raw value ``selector_code``."""

    signal_name: str
    frame_id: int
    start_bit: int
    bit_length: int
    frame_bytes: int = 8
    is_kept: bool = True
    byte_order: str = "little"
    is_signed: bool = False
    is_float: bool = False
    value_factor: float = 1.0
    value_offset: float = 0.0
    choices: dict[int, str] | None = None
    selector_name: str | None = None
    selector_code: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.bits_above <= 64 - self.bit_length < 64:
            raise ValueError(f"signal {self.signal_name!r} does not fit in eight bytes")

    @property
    def is_choice(self) -> bool:
        return self.choices is not None

    @property
    def is_big(self) -> bool:
        return self.byte_order == "big"

    @property
    def bits_above(self) -> int:
        """The number of bits above the signal in the word (byte-swapped first if big-endian)."""
        if self.is_big:
            byte_index, bit_index = divmod(self.start_bit, 8)
            return 8 * byte_index + 7 - bit_index
        return 64 - self.start_bit - self.bit_length

    def can_hold(self, raw_value: int | None) -> bool:
        min_value = -(1 << (self.bit_length - 1)) if self.is_signed else 0
        return raw_value is not None and min_value <= raw_value < min_value + (
            1 << self.bit_length
        )

    def word_with(self, raw_value: int) -> int:
        """Encode a raw value into an otherwise zero word. Pass -1 to get the signal's bit mask."""
        bits = (raw_value % (1 << self.bit_length)) << (
            64 - self.bits_above - self.bit_length
        )
        return int.from_bytes(bits.to_bytes(8, self.byte_order), "little", signed=True)

    def codes_of(self, label: str) -> list[int]:
        """Return the raw values for a label. A value missing from ``choices`` is its own label."""
        codes = [code for code, choice in self.choices.items() if choice == label]
        is_number = label.removeprefix("-").isdecimal() and str(int(label)) == label
        if is_number and int(label) not in self.choices:
            codes.append(int(label))
        return sorted(filter(self.can_hold, codes))


@dataclass(frozen=True)
class SignalCatalog:
    """Signal definitions. Frame ``serial_frame_id`` identifies the charger and has no readings."""

    signals: tuple[Signal, ...]
    serial_frame_id: int = 807
    serial_signal: str = "OverallChargerSerial"

    @classmethod
    def from_table(cls, catalog_df: DataFrame, **serial_settings) -> SignalCatalog:
        """Load the catalog in a deterministic order, which is also the column order of wide tables.

        Multi-signal frames come first, sorted by frame and start bit, then single-signal frames.
        """
        signals = []
        for row in collect_bounded(catalog_df, MAX_SIGNALS, "the signal catalog"):
            choices = row.choices and [
                tuple(c) for c in row.choices if c and None not in tuple(c)
            ]
            fields = {
                **row.asDict(),
                "choices": None if choices is None else dict(choices),
            }
            signals.append(Signal(**fields))
        signal_counts = Counter(signal.frame_id for signal in signals)
        signals.sort(
            key=lambda s: (
                signal_counts[s.frame_id] == 1,
                s.frame_id,
                s.start_bit,
                s.signal_name,
            )
        )
        return cls(tuple(signals), **serial_settings)

    @property
    def reading_signals(self) -> dict[int, Signal]:
        """The signals that produce readings, keyed by ``signal_no`` (their catalog index)."""
        return {
            signal_no: signal
            for signal_no, signal in enumerate(self.signals)
            if signal.is_kept and signal.frame_id != self.serial_frame_id
        }

    def signal_table(self, spark: SparkSession) -> DataFrame:
        """Return a broadcast lookup table with one row of decoding parameters per signal.

        A signal is present in a word if ``word & selector_bits = selected``.
        """
        rows = [
            (s.frame_id, signal_no, s.signal_name, *selection)
            + (s.is_big, s.bits_above, 64 - s.bit_length, s.is_signed, s.is_float)
            + (s.value_factor, s.value_offset, s.choices)
            for signal_no, (s, selection) in enumerate(
                zip(self.signals, self._selections())
            )
        ]
        return F.broadcast(create_small_dataframe(spark, rows, _SIGNAL_TABLE_SCHEMA))

    def frame_table(self, spark: SparkSession) -> DataFrame:
        """Return a broadcast lookup table with one row per frame.

        ``plain_bits`` masks the signals whose decoded values can be compared bitwise. The rest are
        ``special_fields``: multiplexed signals, floats, and choices where codes share a label.
        """
        plain_bits = defaultdict(int)
        special_fields = defaultdict(list)
        for signal, selection in zip(self.signals, self._selections()):
            mask = signal.word_with(-1)
            aliases = _build_code_aliases(signal)
            if signal.is_float and not signal.is_choice:
                float_masks = map(
                    signal.word_with, (_FLOAT_MAGNITUDE_MASK, _FLOAT_EXPONENT_MASK)
                )
                special_fields[signal.frame_id].append(
                    (*selection, mask, *float_masks, None)
                )
            elif signal.value_factor == 0 and not signal.is_choice:
                continue
            elif aliases or signal.selector_name is not None:
                special_fields[signal.frame_id].append(
                    (*selection, mask, None, None, aliases)
                )
            else:
                plain_bits[signal.frame_id] |= mask

        frames = sorted({(s.frame_id, s.frame_bytes, s.is_kept) for s in self.signals})
        if len(frames) > len({signal.frame_id for signal in self.signals}):
            raise ValueError(
                "the signals of a frame disagree in frame_bytes or is_kept"
            )
        rows = [
            (*frame, plain_bits[frame[0]], special_fields[frame[0]]) for frame in frames
        ]
        return F.broadcast(create_small_dataframe(spark, rows, _FRAME_TABLE_SCHEMA))

    def _selections(self) -> list[tuple[int, int]]:
        """Return each signal's multiplexer mask and value (``selector_bits``, ``selected``)."""
        always_present, never_present = (0, 0), (0, 1)
        signals_by_key = {
            (signal.frame_id, signal.signal_name): signal for signal in self.signals
        }
        selections = []
        for signal in self.signals:
            selector = signals_by_key.get((signal.frame_id, signal.selector_name))
            if selector and selector.can_hold(signal.selector_code):
                expected_bits = selector.word_with(signal.selector_code)
                selections.append((selector.word_with(-1), expected_bits))
            else:
                selections.append(
                    always_present if signal.selector_name is None else never_present
                )
        return selections


def _build_code_aliases(signal: Signal) -> dict[int, int] | None:
    """Map the bits of each alias code to those of the lowest code with the same label."""
    aliases = {}
    for label in set((signal.choices or {}).values()):
        words = [signal.word_with(code) for code in signal.codes_of(label)]
        aliases |= {word: words[0] for word in words[1:]}
    return aliases or None
