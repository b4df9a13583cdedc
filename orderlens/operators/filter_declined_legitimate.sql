SELECT * FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude
