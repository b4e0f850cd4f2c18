SELECT carrier_id, carrier_name FROM offered_carriers
UNION ALL SELECT carrier_id, carrier_name FROM carriers ANTI JOIN offered_carriers USING (carrier_id)
