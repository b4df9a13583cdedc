SELECT * FROM pagamentos WHERE NOT avaliacao_fraude.fraude
