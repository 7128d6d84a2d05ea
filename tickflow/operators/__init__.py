"""DataFrame -> DataFrame operators over ticks, topic records, landing lines and exchange frames.

Modules: ``activity`` (ticks per symbol and day), ``cleanse`` (silver rule), ``daily`` (daily summaries), ``windows`` (moving average),
``latest`` (latest tick per symbol), ``changes`` (price changes and alert text), ``envelopes``
(frames to ticks), ``records`` (topic and landing codecs), ``replay`` (batch replays of the
streaming jobs) and ``sizing`` (checked broadcasts).
"""
