-- PUT items with no DELETE on the same (pk, sk, gsi1_pk), NULL matching NULL.
SELECT p.item_id FROM kv_items p
WHERE p.op = 'PUT' AND NOT EXISTS (
  SELECT 1 FROM kv_items d WHERE d.op = 'DELETE' AND d.pk IS NOT DISTINCT FROM p.pk
    AND d.sk IS NOT DISTINCT FROM p.sk AND d.gsi1_pk IS NOT DISTINCT FROM p.gsi1_pk)
