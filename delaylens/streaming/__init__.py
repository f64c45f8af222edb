"""Update results incrementally as snapshots arrive.

Departure boards and weather readings can arrive days late and still change a result, so a watermark
would either drop them or hold all history in the state store. These jobs keep their state in the
result table instead: each micro-batch atomically appends its changes to the affected day partitions
along with its batch ID. A restarted query replays its last micro-batch and skips it if that ID is
already committed.
"""
