"""History retained in the raw layer but overwritten in the keyed layers: previous versions, transitions and delays."""
