import numpy as np

from assaylake.functions.gaps import decode_gaps, encode_gaps


def test_gap_encoding_round_trips_within_bitmap_size_at_any_density():
    densities = np.repeat([0, 0.002, 0.04, 0.125, 0.5, 1], 50)[:, None]
    bits = np.vstack(
        [
            np.random.default_rng(0).random((300, 1024)) < densities,
            np.eye(1024, dtype=bool),
        ]
    )
    encoded = encode_gaps(bits)
    assert max(map(len, encoded.to_pylist())) == 128
    for row_slice in (slice(None), slice(0, 3), slice(120, 220), slice(260, 270)):
        assert np.array_equal(decode_gaps(encoded[row_slice], 1024), bits[row_slice])
