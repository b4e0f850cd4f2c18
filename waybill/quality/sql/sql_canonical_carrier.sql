SELECT carrier_name, canonical_name FROM name_readings
