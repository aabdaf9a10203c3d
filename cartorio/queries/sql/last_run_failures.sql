SELECT id_arquivo, id_execucao, nome_arquivo, status, erro_mensagem FROM controle_arquivos
WHERE status = 'FALHA' AND id_execucao = (SELECT max(id_execucao) FROM controle_sincronizacao)
