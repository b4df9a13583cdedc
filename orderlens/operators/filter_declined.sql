SELECT * FROM pagamentos WHERE NOT status
