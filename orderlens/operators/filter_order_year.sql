SELECT * FROM pedidos
WHERE DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
